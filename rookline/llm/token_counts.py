"""Token counts by byte-pair merging, without producing token ids.

The symbols of a piece form a linked list, its mergeable pairs a heap. The
lowest-ranked pair is popped and merged again and again; every merge removes
one symbol, so the count is the number of initial symbols less the merges.

Counts equal those of the tokenizer library for the same ``.json`` file,
including its treatment of special strings inside a text (one token each).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rookline.llm.splitting import Splitter, newer_letters
from rookline.llm.words import Memo


def english_vocabulary(folder: str | None = None) -> str:
    """Path of the English byte-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> list[str]:
    """How vocabulary files write each byte: visible Latin-1 characters stand for
    themselves, the others for the characters from U+0100 on, in byte order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(hidden)) for byte in range(256)]


def load_merges(path: str) -> tuple[dict, list[int], list[str]]:
    """Merges of a byte-level ``.json`` vocabulary: ``(left, right) -> (rank, merged)``,
    the symbol of each byte, and the special strings."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec["normalizer"] \
            or model.get("ignore_merges") or model.get("type") != "BPE":
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = model["vocab"]
    pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"])
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
    return merges, [ids[symbol] for symbol in _byte_symbols()], [x["content"] for x in spec["added_tokens"]]


def _newer_letters(path: str) -> str:
    split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
    return newer_letters(lambda c: len(split("a" + c)) == len(split("1" + c)) == 2)


class MergeCounter:
    def __init__(self, merges: dict, symbols: list[int], special: list[str], newer: str = ""):
        self.merges, self.symbols = merges, symbols
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.splitter = Splitter(newer)
        self.chunk_counts = Memo(lambda chunk: sum(map(self.piece_counts.__getitem__, self.splitter.pieces(chunk))))
        self.piece_counts = Memo(lambda piece: self.count_piece(piece.encode()))

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(
            sum(map(self.chunk_counts.__getitem__, self.splitter.chunks(part))) for part in parts)

    def count_piece(self, data: bytes) -> int:
        size, merge = len(data), self.merges.get
        symbol = [self.symbols[byte] for byte in data]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(found[0], i, symbol[i], symbol[i + 1], found[1]) for i in range(size - 1)
                 if (found := merge((symbol[i], symbol[i + 1])))]
        heapify(queue)
        merged = 0
        while queue:
            _, at, left, right, joined = heappop(queue)
            other = after[at]
            if symbol[at] != left or other >= size or symbol[other] != right:
                continue  # one of the two was merged otherwise meanwhile
            symbol[at], symbol[other] = joined, -1
            after[at] = behind = after[other]
            merged += 1
            if behind < size:
                before[behind] = at
                if found := merge((joined, symbol[behind])):
                    heappush(queue, (found[0], at, joined, symbol[behind], found[1]))
            if (first := before[at]) >= 0 and (found := merge((symbol[first], joined))):
                heappush(queue, (found[0], first, symbol[first], joined, found[1]))
        return size - merged


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add ``count``: the number of tokens of the whole ``text`` (long).

    A NULL text counts as empty (0 tokens); a column named ``count`` is
    replaced; every other column and every row, repeated ones too, stays.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((*load_merges(vocabulary_path), _newer_letters(vocabulary_path)))

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = MergeCounter(*vocabulary.value)
        for texts in batches:
            yield pa.array((counter.count(x.as_py() or "") for x in texts), pa.int64())

    return docs.withColumn(count, tokens(F.col(text)))
