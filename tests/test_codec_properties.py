"""Codecs against plain-Python statements of the same rules, on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rookline.functions import codecs

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
WS = " \t\n\x0b\f\r"


def whole_integer(text, limited=True):
    if text is None:
        return None
    s = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if not limited or INT_MIN <= v <= INT_MAX else None


def time_control(text):
    if text is None:
        return None
    parts = text.split("+")
    base = whole_integer(parts[0], limited=False)
    inc = whole_integer(parts[1], limited=False) if len(parts) > 1 else 0
    if base is None or inc is None:
        return None
    total = base + 40 * inc
    return total if INT_MIN <= total <= INT_MAX else None


def eco(text):
    if text is None or len(text) != 3 or not re.fullmatch(r"[A-Ea-e][0-9]{2}", text):
        return None
    return (ord(text[0].upper()) - ord("A")) * 100 + int(text[1:])


pieces = st.sampled_from(["", "0", "1", "7", "60", "180", "2", "+", "-", " ", "\t", "a", "_", ".", "99999999999", "3000000000+-50000000",
                          "A", "e", "C6", "0+", "/"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_codecs_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(codecs.encode_time_control("v"), codecs.encode_elo("v"), codecs.encode_eco("v")).collect()
    for v, (tc, elo, code) in zip(values, rows):
        assert tc == time_control(v), v
        assert elo == whole_integer(v), v
        assert code == eco(v), v
