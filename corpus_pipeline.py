"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Each stage takes the documents its predecessor left, as a table on shared
storage, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm import bpe_tree, minhash_dedup, quality_ledger, secret_index, source_mix
from rookline.session import scratch_path, table_path

NEAR_SIMILARITY = 80  # per cent of their shingles that two documents share, for one to be dropped


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    return quality_ledger.build_ledger(docs).where(~quality_ledger.rejected("v2")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates; wordless texts stay."""
    groups = minhash_dedup.group_near_duplicates(docs, min_similarity=NEAR_SIMILARITY)
    repeated = groups.where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    left = hashed.join(repeated, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_anti")
    # A row delivered twice is its own near-duplicate and has one id: one of the two stays.
    return left.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, each secret in its text replaced by the secret's kind."""
    clean = secret_index.scan_secrets(docs).withColumn("text", secret_index.redact(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
    return clean.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources opens it: not at all, once, or up to three times."""
    taken = source_mix.mix_sources(docs).select("digest", "copies").groupBy("digest").agg(F.max("copies").alias("copies")) \
        .where("copies > 0")
    return docs.withColumn("_digest", source_mix.row_digest()).join(taken, F.col("_digest") == F.col("digest")) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as unsigned 32-bit integers, checked by decoding them again."""
    ranks = bpe_tree.multilingual_ranks()
    encoded = bpe_tree.decode_ids(bpe_tree.encode_texts(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", bpe_tree.token_count().alias("n_tokens"), "token_ids",
                          same.alias("round_trip"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("redact_secrets", redact_secrets),
    ("mix_to_weights", mix_to_weights),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
