"""Find licence notices in texts, misspelt ones too.

Texts are compared as lower-case words with single spaces. A notice that may
hold up to k errors is cut into k + 1 seeds: whatever the errors, at least one
seed is left intact (the pigeonhole principle), so plain string search for the
seeds finds every candidate place. Only around such a place does the ``regex``
library's matching with bounded errors decide, and report the exact span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.llm.columns import with_fields

# Lower-cases A-Z and blanks every ASCII character that is neither letter nor digit.
WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))


@dataclass(frozen=True)
class Notice:
    label: str
    words: str      # lower-case words with single spaces
    errors: int = 0  # insertions, deletions and substitutions allowed

    def seeds(self) -> list[tuple[int, str]]:
        """Exact parts, one more than errors allowed, with their places in the notice."""
        parts = self.errors + 1
        edges = [len(self.words) * i // parts for i in range(parts + 1)]
        return [(start, self.words[start:stop]) for start, stop in zip(edges, edges[1:])]


# Short phrases must stand word for word; longer notices may be misspelt.
PHRASES = [
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
]
NOTICES = [
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "licensed under a creative commons attribution", 4),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("mit", "released under the mit license", 2),
    Notice("reserved", "all rights reserved", 1),
]

PLACE = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                   ("errors", pa.int64()), ("similarity", pa.float64())])


class NoticeFinder:
    def __init__(self, notices: list[Notice]):
        self.notices = [(notice, notice.seeds(),
                         regex.compile(f"(?b)(?:{regex.escape(notice.words, literal_spaces=True)}){{e<={notice.errors}}}"))
                        for notice in notices]

    def find(self, text: bytes) -> tuple[int, list[dict]]:
        """Number of words, and every place where a notice stands."""
        words = text.translate(WORDS_ONLY).split()
        line = f" {b' '.join(words).decode()} "
        places, spaces = [], None
        for notice, seeds, pattern in self.notices:
            spans = self._exact(line, notice) if not notice.errors else self._fuzzy(line, notice, seeds, pattern)
            if spans and spaces is None:
                spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), "<u4") == ord(" "))
            for start, stop, errors in sorted(spans):
                first = int(np.searchsorted(spaces, start, "right")) - 1
                places.append({"label": notice.label, "exact": not notice.errors, "first_word": first, "errors": errors,
                               "last_word": int(np.searchsorted(spaces, stop)) - 1,
                               "similarity": 1 - errors / len(notice.words)})
        return len(words), places

    @staticmethod
    def _exact(line: str, notice: Notice) -> list[tuple[int, int, int]]:
        phrase, spans, at = f" {notice.words} ", [], -1
        while (at := line.find(phrase, at + 1)) >= 0:
            spans.append((at + 1, at + 1 + len(notice.words), 0))
        return spans

    @staticmethod
    def _fuzzy(line: str, notice: Notice, seeds: list, pattern: regex.Pattern) -> set[tuple[int, int, int]]:
        spans: set[tuple[int, int, int]] = set()
        covered = bytearray(len(line))  # 1 where a found span lies
        for offset, seed in seeds:
            at = -1
            while (at := line.find(seed, at + 1)) >= 0:
                if covered[at]:
                    continue
                start = max(1, at - offset - notice.errors)
                found = pattern.search(line, start, start + len(notice.words) + 2 * notice.errors)
                if found:
                    spans.add((*found.span(), sum(found.fuzzy_counts)))
                    covered[found.start():found.end()] = b"\1" * len(found[0])
        return spans


def scan_notices(docs: DataFrame, notices: list[Notice] | None = None, text: str = "text") -> DataFrame:
    """Add ``n_words`` (long) and ``notices``: an array of label, whether the
    notice had to stand word for word, first and last word (from 0), errors and
    similarity (1: no error), one per place.

    A NULL or wordless text has no places. Columns of these names are replaced;
    every other column and every row, repeated ones too, stays. ``notices``
    defaults to the phrases and notices above.
    """
    wanted = [*PHRASES, *NOTICES] if notices is None else notices
    fields = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(PLACE))])

    @F.arrow_udf("n_words long, notices array<struct<label string, exact boolean, first_word long, last_word long, "
                 "errors long, similarity double>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(wanted)
        for texts in batches:
            found = (finder.find(x.as_py() or b"") for x in texts.cast(pa.binary()))
            yield pa.array(({"n_words": n, "notices": places} for n, places in found), fields)

    return with_fields(docs, scanned(F.col(text)), ["n_words", "notices"])
