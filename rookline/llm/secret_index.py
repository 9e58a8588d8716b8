"""Secret scans over a trigram inverted index, in DataFrame functions only.

Each rule's regular expression is turned into a Boolean trigram query: the
strings that any match must hold, as alternatives of trigram sets. Postings
(trigram, document) are intersected per alternative, and only the documents
left over are searched with the expression itself. An expression without a
string of three characters that every match holds is searched for in every
text instead.

The index holds just the trigrams that some rule asks for and ignores case,
so it may name too many documents, never too few.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.storage import stored

Alternatives = list[frozenset[str]]


@dataclass(frozen=True)
class SecretRule:
    kind: str
    pattern: str         # matched leftmost first, without overlaps; must mean the same in Java and Python
    group: int = 0       # the group that holds the secret
    min_length: int = 0  # shorter secrets are dropped


# A private key to its END line, past anything without five dashes in a row. Where that line is missing: the key's
# header fields and the runs of base64 that follow, of which only one alone on its line may be short.
BASE64 = "[A-Za-z0-9+/=]"
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:[\r\n\x20\t]*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
               rf"(?:[^A-Za-z0-9+/=-]{{1,16}}+{BASE64}{{20,}}+)*+"
               rf"(?:(?:[\r\n]++[\x20\t]*+|(?:\\r)?\\n){BASE64}++(?![^\r\n\"'\\]))*+)")

RULES = [
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("private_key", PRIVATE_KEY),
]
# Strings (and alternatives of a query) followed up at once; more are not told apart.
MAX_STRINGS = 16
BLOCK = 128  # matches of one text whose places are added up together


def _strings(item: tuple) -> set[str] | None:
    """Every string, in lower case, that one element of a parsed pattern can match; None if too many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and len(value) <= MAX_STRINGS and all(str(op) == "LITERAL" for op, _ in value):
        return {chr(code).lower() for _, code in value}
    if kind == "SUBPATTERN":
        return _sequence_strings(value[-1])
    if kind == "BRANCH":
        options = [_sequence_strings(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _sequence_strings(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence_strings(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Alternatives:
    """Alternatives of trigrams of which every match of ``pattern`` holds one whole set.

    An empty list: matches need no trigram, so every text must be searched.
    """
    query: Alternatives = []
    run: set[str] = {""}
    for item in [*re._parser.parse(pattern), ("END", None)]:
        more = _strings(item)
        if more is not None and len(run) * len(more) <= MAX_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        if min(map(len, run)) >= 3 and len(query or [1]) * len(run) <= MAX_STRINGS:
            grams = [frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in sorted(run)]
            query = [a | b for a, b in product(query, grams)] if query else grams
        run = more if more is not None else {""}
    return query


def build_index(docs: DataFrame, rules: list[SecretRule], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings ``(trigram, key)`` of every trigram the rules ask for, written to shared storage."""
    wanted = sorted({gram for rule in rules for grams in trigram_query(rule.pattern) for gram in grams})
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(gram)), F.lit(gram)) for gram in wanted]))
    postings = docs.select(F.col(key).alias("key"), F.lower(text).alias("folded")) \
        .select("key", F.explode(held).alias("trigram"))
    return stored(postings, "trigram-index")


def _query_terms(spark: SparkSession, rules: list[SecretRule]) -> DataFrame:
    """One row per rule, alternative and trigram, each trigram with a bit of its own."""
    terms = [F.struct(F.lit(rule.kind).alias("kind"), F.lit(number).alias("alternative"), F.lit(gram).alias("trigram"),
                      F.lit(1 << bit).cast("long").alias("bit"), F.lit((1 << len(grams)) - 1).cast("long").alias("all"))
             for rule in rules for number, grams in enumerate(trigram_query(rule.pattern))
             for bit, gram in enumerate(sorted(grams))]
    return spark.range(1).select(F.inline(F.array(*terms)))


def candidates(postings: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Documents whose postings fulfil a rule's query: ``(key, kinds)``, one row per key."""
    terms = F.broadcast(_query_terms(postings.sparkSession, rules))  # as many rows as the rules have trigrams
    met = postings.join(terms, "trigram").groupBy("key", "kind", "alternative", "all").agg(F.bit_or("bit").alias("bits"))
    found = met.where(F.col("bits") == F.col("all")).groupBy("key").agg(F.collect_set("kind").alias("kinds"))
    return stored(found, "secret-candidates")  # its true size then decides how it is joined


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of whole numbers from 0 up.

    An array that grows by an element is copied each time. So totals grow only
    within blocks, and each block starts from the total of those before it.
    """
    zero = F.lit(0).cast("long")

    def totals(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda seen, value: F.concat(seen, F.array(combine(F.element_at(seen, -1), value))))

    def joined(blocks: Column) -> Column:
        starts = totals(F.transform(blocks, lambda block: F.aggregate(block, zero, combine)), zero)
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)),
                                    lambda block, start: F.slice(totals(block, start), 2, BLOCK)))

    def cut(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(whole, at, BLOCK))

    return _with(values, lambda whole: _with(cut(whole), joined))


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of one rule in code points, from the lengths of its matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    parts = F.transform(found, lambda part: F.struct(
        F.char_length(part["gap"]).cast("long").alias("gap"), F.coalesce(F.char_length(part["match"]), F.lit(0)).cast("long").alias("match"),
        F.coalesce(part["match"].isNotNull() & (F.char_length(part["secret"]) >= rule.min_length), F.lit(False)).alias("keep")))

    def span(part: Column, stop: Column) -> Column:
        return F.when(part["keep"], F.struct((stop - part["match"]).alias("start"), F.lit(order).alias("order"), stop.alias("stop"),
                                             F.lit(rule.kind).alias("kind")))

    return _with(parts, lambda held: F.array_compact(F.zip_with(
        held, _running(F.transform(held, lambda part: part["gap"] + part["match"]), lambda a, b: a + b), span)))


def scan_secrets(docs: DataFrame, rules: list[SecretRule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, order, stop, kind) by start, then by the rules' order.

    ``stop`` is exclusive; places count code points. A NULL text holds none (an
    empty array). Keys may be NULL or repeated: they only narrow the search, and
    every row is searched in its own text. A column named ``secrets`` is replaced;
    every other column and every row stays.
    """
    found = candidates(build_index(docs, rules, key, text), rules) \
        .select(F.col("key").alias("_candidate"), F.col("kinds").alias("_kinds"))
    joined = docs.join(found, docs[key].eqNullSafe(found["_candidate"]), "left")
    none = F.array().cast("array<struct<start:bigint,order:int,stop:bigint,kind:string>>")
    spans = []
    for order, rule in enumerate(rules):
        suspect = F.array_contains("_kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        spans.append(F.when(suspect & F.col(text).rlike(rule.pattern), _spans(F.col(text), rule, order)).otherwise(none))
    return joined.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_candidate", "_kinds")


def redact(text: Column, secrets: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    # With four bytes for every code point, a piece is found without counting from the start of the text.
    wide = F.encode(text, "UTF-32")

    def between(whole: Column, start: Column, stop: Column) -> Column:
        return F.decode(F.substring(whole, (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")), "UTF-32")

    def pieces(whole: Column, spans: Column, reached: Column) -> Column:
        def piece(span: Column, place: Column) -> Column:
            done = F.when(place == 0, F.lit(0).cast("long")).otherwise(F.get(reached, place - 1))
            return F.when(span["start"] >= done, F.concat(between(whole, done, span["start"]), F.lit("<"), span["kind"], F.lit(">"))) \
                .otherwise("")
        tail = between(whole, F.element_at(reached, -1), (F.octet_length(whole) / 4).cast("long"))
        return F.concat(F.array_join(F.transform(spans, piece), ""), tail)

    return F.when(F.size(secrets) == 0, text).otherwise(_with(wide, lambda whole: _with(secrets, lambda spans: _with(
        _running(F.transform(spans, lambda span: span["stop"]), lambda a, b: F.greatest(a, b)), lambda reached: pieces(whole, spans, reached)))))
