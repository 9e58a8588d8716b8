"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps its measurements
and one bit per failed rule, so a policy (a named, versioned choice of rules)
is a bit mask that can be applied, changed or compared later without reading
a text again, and an ablation is an aggregation over the bits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookline.llm.columns import with_fields

MEASURES = ["n_words", "word_chars", "n_lines", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = [b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"]
SPACES = [b" ", b"\t", b"\n", b"\v", b"\f", b"\r"]

# Rule name -> when it fails, over the measurements. A rule's bit is its place
# in this list, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 25 * n_words",
}
# Policy version -> the rules that reject a document under it.
POLICIES: dict[str, list[str]] = {
    "v1": ["few_words", "repeated_phrases"],
    "v2": ["few_words", "repeated_phrases", "symbols", "repeated_lines", "long_words"],
}


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    code_points = len(text.decode(errors="replace"))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, reached = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(reached, at)
                reached = at + 3
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), code_points - sum(map(text.count, SPACES)), len(lines),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def build_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements (longs) and ``failures`` (long, bit i: rule i failed).

    A NULL text has no words. Columns of these names are replaced; every other
    column and every row, repeated ones too, stays.
    """
    fields = pa.struct([(name, pa.int64()) for name in MEASURES])

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = (measure(x.as_py() or b"") for x in texts.cast(pa.binary()))
            yield pa.array((dict(zip(MEASURES, row)) for row in rows), fields)

    wide = with_fields(docs, measured(F.col(text)), MEASURES)
    bits = [F.when(F.expr(failing), F.lit(1 << bit)).otherwise(0) for bit, failing in enumerate(RULES.values())]
    return wide.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rejected(policy: str, failures: str = "failures") -> Column:
    """True where a ledger row fails any rule of the policy."""
    return F.col(failures).bitwiseAND(mask(POLICIES[policy])) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents it alone rejects.

    Ledger rows are first counted by their bits (at most one row per
    combination of rules), so texts and documents are not touched again.
    """
    rules = POLICIES[policy]
    kinds = ledger.groupBy(F.col("failures").bitwiseAND(mask(rules)).alias("bits")).agg(F.count("*").alias("docs"))
    each = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit"))
                               for rule in rules]))
    return kinds.select("bits", "docs", each.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("rejected_by_it_alone"))
