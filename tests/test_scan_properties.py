"""The record scan against a plain-Python reading of the record rule, on generated archives."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rookline.operators import scan
from rookline.sources.tables import PGN_LINES_SCHEMA

# Made-up line shapes: starts, tags, look-alike tags, moves, blanks, carriage returns.
SHAPES = ['[Event "g"]', '[EventDate "x"]', '[Result "1-0"]', '[ECO "C60"]', "", "  ", "\r", "1. e4 1-0",
          '[Result "0-1"]\r', "junk", ' [Opening "x"] ']


def reference(rows):
    """Records per archive: copies once, line order, start at '[Event ', whitespace trimmed."""
    out = []
    for archive in sorted({a for a, _, _ in rows}):
        lines = sorted({(n, t) for a, n, t in rows if a == archive})
        records, current = [], None
        for n, t in lines:
            t = t[:-1] if t.endswith("\r") else t
            if t.startswith("[Event ") or current is None:
                current = [n, []]
                records.append(current)
            current[1].append(t)
        for first, texts in records:
            pgn = "\n".join(texts).strip(" \t\n\x0b\f\r")
            if pgn:
                out.append((archive.removesuffix(".pgn.zst"), first, pgn))
    return sorted(out)


line = st.tuples(st.sampled_from(["a.pgn.zst", "b.pgn.zst"]), st.integers(0, 60), st.sampled_from(SHAPES))


@settings(max_examples=25, deadline=None)
@given(st.lists(line, min_size=1, max_size=80), st.integers(1, 6))
def test_scan_follows_the_record_rule(spark, rows, bits):
    # Copies of an (archive, line number) carry the same text, as redelivered lines do.
    text_of = {}
    rows = [(a, n, text_of.setdefault((a, n), t)) for a, n, t in rows]
    df = spark.createDataFrame(rows, PGN_LINES_SCHEMA)
    got = sorted(tuple(r) for r in scan.scan_records(df, block_bits=bits).collect())
    assert got == reference(rows)
