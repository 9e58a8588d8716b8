"""Split a text into the pieces that byte-level BPE merges within.

Tokenizer libraries carry their own Unicode tables. Characters that are
letters or digits to the ``regex`` module but not yet to a library (which
takes them for symbols) are found by asking that library, so that pieces
agree with it for every character whatever the installed versions.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

import regex

# The pieces of byte-level BPE, as the rank files' tokenizers split them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def newer_letters(is_symbol: Callable[[str], bool]) -> str:
    """Recent letters and digits that a library, asked through ``is_symbol``, doesn't know."""
    known = regex.compile(r"[\p{L}\p{N}]").match
    recent = (c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Cn" and known(c))
    return "".join(filter(is_symbol, recent))


def _pattern(letter: str, digit: str) -> str:
    """The same with other classes of letters and digits."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?(?:{letter})+| ?(?:{digit})+"
            rf"| ?(?:(?!{letter}|{digit})\S)+|\s+(?!\S)|\s+")


class Splitter:
    """Cut a text into chunks that can be encoded on their own, and chunks into pieces.

    In ordinary prose every space or line feed stands alone between two words,
    and a piece always starts there. Such texts are cut by plain string search,
    and a chunk is a word with the space before it and the marks after it: few
    enough to be remembered. Any other text is cut into its pieces at once.
    """

    def __init__(self, newer: str = ""):
        self.newer = frozenset(newer)
        spaces = (c for c in map(chr, range(0x3001)) if c not in " \n" and (c.isspace() or regex.match(r"\s", c)))
        self.unusual = self.newer.union("\0", spaces)
        self.usual = regex.compile(SPLIT_PATTERN).findall
        self.exact = regex.compile(_pattern(rf"(?![{newer}])\p{{L}}", rf"(?![{newer}])\p{{N}}")).findall \
            if newer else self.usual

    def chunks(self, text: str) -> list[str]:
        if self.unusual.isdisjoint(text):
            found = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
            if " " not in found and "\n" not in found:
                return found
        return self.pieces(text)

    def pieces(self, text: str) -> list[str]:
        return self.usual(text) if text.isascii() or self.newer.isdisjoint(text) else self.exact(text)
