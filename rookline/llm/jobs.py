"""Corpus reports: each job reads its whole table from a folder and returns one row per record.

``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm import (bpe_tree, embedding_dedup, minhash_dedup, ngram_bloom, notice_scan, quality_ledger,
                          secret_index, source_mix, token_counts)
from rookline.session import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def _hex_digest(value: Column) -> Column:
    return F.sha2(value, 256)


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests of its token ids and of the decoded bytes."""
    ranks = bpe_tree.multilingual_ranks(tokenizer_dir)
    encoded = bpe_tree.encode_texts(_read(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe_tree.decode_ids(encoded, ranks).select(
        "doc_id", bpe_tree.token_count().alias("n_tokens"), _hex_digest(F.col("token_ids")).alias("ids_sha256"),
        _hex_digest(F.col("decoded")).alias("decoded_sha256"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three common kinds, their digest, and all spans."""
    found = secret_index.scan_secrets(_read(spark, folder, "documents").select("doc_id", "text"))
    common = [rule.kind for rule in secret_index.RULES[:3]]

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", "secrets").select(
        "doc_id", *map(count, common),
        _hex_digest(listed(F.filter("secrets", lambda x: x["order"] < len(common)))).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings, whatever their labels."""
    return embedding_dedup.link_embeddings(_read(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix at the sources' target weights takes."""
    return source_mix.mix_sources(_read(spark, folder, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken")


def quality_report(spark: SparkSession, folder: str, policy: str = "v2") -> DataFrame:
    """Quality measurements of every document, and whether the policy keeps it."""
    ledger = quality_ledger.build_ledger(_read(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_ledger.rejected("v1").alias("base_failed"),
                         (~quality_ledger.rejected("v1") & ~quality_ledger.rejected(policy)).alias("kept"), "failures")


def token_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, token_counts.english_vocabulary(tokenizer_dir))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, each with the one to keep."""
    return minhash_dedup.group_near_duplicates(_read(spark, folder, "documents")).drop("text_hash")


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: word-for-word phrases, and all labels with the best match's similarity."""
    found = notice_scan.scan_notices(_read(spark, folder, "documents").select("doc_id", "text"))
    exact = F.filter("notices", lambda x: x["exact"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda x: x["first_word"])).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["similarity"])), F.lit(0.0)).alias("score"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from four fifths of them; the others are held out."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    held_out = F.coalesce(remainder == 1, F.lit(False))
    scores = ngram_bloom.score_texts(_read(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
