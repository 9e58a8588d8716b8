"""Column codecs between PGN tag text and stored feature values.

Every codec is a ``Column -> Column`` function built from Spark's native
expressions, so it runs inside whole-stage code generation and never
leaves the JVM. Bad input gives NULL; nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result tag texts and their stored codes: black win, draw, white win.
RESULT_CODES = {"0-1": 0, "1/2-1/2": 1, "1-0": 2}

# ECO opening families, in code order: the letter's place times 100 plus
# the two digits gives the code (C60 is 260).
ECO_LETTERS = "ABCDE"

# Moves assumed per game when an increment is turned into seconds per side.
INCREMENT_MOVES = 40

# Speed classes by estimated seconds per side: upper bound (exclusive) and
# name; anything at or above the last bound is Classical, NULL is Unknown.
SPEED_CLASSES = [(30, "UltraBullet"), (180, "Bullet"), (600, "Blitz"), (1800, "Rapid")]
SPEED_TOP = "Classical"
SPEED_UNKNOWN = "Unknown"

# White space as regular expressions' \s understand it: space, tab, line
# feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (plain ``trim`` strips spaces only)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def integer_text(c: Column | str, kind: str = "int") -> Column:
    """A whole base-10 integer with an optional sign, surrounding white space
    ignored; anything else (``?``, ``1.5``, ``1_0``, empty, out of the range of
    ``kind``) is NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast(kind))


def encode_result(c: Column | str) -> Column:
    """``0-1`` is 0, ``1/2-1/2`` is 1, ``1-0`` is 2; other text and NULL are NULL."""
    pairs = []
    for text, code in RESULT_CODES.items():
        pairs += [F.lit(text), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), _col(c)).cast("smallint")


def encode_elo(c: Column | str) -> Column:
    """Rating text to integer."""
    return integer_text(c)


def encode_eco(c: Column | str) -> Column:
    """Exactly three characters: a letter A-E in either case, then two digits."""
    c = _col(c)
    valid = (F.length(c) == 3) & c.rlike("^[A-Ea-e][0-9][0-9]$")
    letter_place = F.ascii(F.upper(F.substring(c, 1, 1))) - F.ascii(F.lit("A"))
    return F.when(valid, letter_place * 100 + F.substring(c, 2, 2).cast("int")).cast("smallint")


def encode_time_control(c: Column | str) -> Column:
    """``base+inc`` is ``base + 40 * inc``; a missing increment counts as 0.

    Parts after the second ``+`` are ignored; an unreadable part or an
    overflow gives NULL.
    """
    parts = F.split(_col(c), "[+]", -1)
    base = integer_text(F.get(parts, 0), "decimal(30,0)")
    inc = F.when(F.size(parts) >= 2, integer_text(F.get(parts, 1), "decimal(30,0)")).otherwise(F.lit(0))
    return (base + inc * F.lit(INCREMENT_MOVES)).try_cast("int")


def decode_result(c: Column | str) -> Column:
    """Inverse of :func:`encode_result`; an unknown code becomes its own text."""
    c = _col(c)
    pairs = []
    for text, code in RESULT_CODES.items():
        pairs += [F.lit(code), F.lit(text)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c.cast("int")), c.cast("string"))


def decode_eco(c: Column | str) -> Column:
    """0..499 to a letter and two digits (5 is ``A05``); anything else NULL."""
    c = _col(c).cast("int")
    letter = F.substring(F.lit(ECO_LETTERS), F.floor(c / 100).cast("int") + 1, 1)
    number = F.lpad((c % 100).cast("string"), 2, "0")
    return F.when(c.between(0, 499), F.concat(letter, number))


def decode_time_control(c: Column | str) -> Column:
    """Speed class of an estimated number of seconds per side."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(SPEED_UNKNOWN))
    for bound, name in SPEED_CLASSES:
        expr = expr.when(c < bound, F.lit(name))
    return expr.otherwise(F.lit(SPEED_TOP))
