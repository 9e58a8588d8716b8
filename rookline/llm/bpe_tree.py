"""Byte-level BPE encoding and decoding as a tree reduction.

Token sequences under "encode the joined bytes" form a monoid: a piece of
text is halved until the halves are short, each half is encoded on its own,
and neighbours are joined again. Only tokens near the seam can change, so a
join re-encodes a window of a few tokens on either side of it and widens the
window until it provably holds everything that changes.

The proof is local: a token sequence is the encoding of its bytes exactly
when every two adjacent tokens, encoded together, give themselves back. The
halves fulfil this inside, the window does so inside, hence the join is right
once the two pairs at the window's edges do so too. A piece of a million
characters without a space therefore costs about as much per byte as prose.

Token ids are kept packed, four bytes each in little-endian order: the form
training loaders read, and a quarter of the cost of SQL arrays.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookline.llm.splitting import SPLIT_PATTERN, Splitter, newer_letters
from rookline.llm.words import Memo

LEAF_BYTES = 16      # halves up to this length are merged directly
SEAM_TOKENS = 2      # tokens on either side of a seam in the first window
SHORT_WINDOW = 256   # bytes up to which searching all pairs again is the fastest way to merge
DECODE_LEAF = 4096   # ids joined at once at the bottom of the decoding tree


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def multilingual_ranks(folder: str | None = None) -> str:
    """Path of the multilingual rank file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class TreeEncoder:
    def __init__(self, ranks: dict[bytes, int], newer: str = ""):
        self.ranks = ranks
        self.splitter = Splitter(newer)
        self.chunk_ids = Memo(lambda chunk: b"".join(map(self.piece_ids.__getitem__, self.splitter.pieces(chunk))))
        self.piece_ids = Memo(self._packed)
        self.stable = Memo(lambda pair: self.merge(pair[0] + pair[1]) == [*pair])

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        return b"".join(map(self.chunk_ids.__getitem__, self.splitter.chunks(text)))

    def _packed(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = [data] if data in self.ranks else self.tree(data)
        return np.array([self.ranks[token] for token in tokens], "<u4").tobytes()

    def tree(self, data: bytes) -> list[bytes]:
        """Tokens of one piece. The cut is a power of two, so that long runs of
        one character fall into the same tokens on both sides of it."""
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        cut = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.tree(data[:cut]), self.tree(data[cut:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        reach = SEAM_TOKENS
        while True:
            start, stop = max(0, len(left) - reach), min(len(right), reach)
            window = self.merge(b"".join(left[start:] + right[:stop]))
            if (start == 0 or self.stable[left[start - 1], window[0]]) and \
                    (stop == len(right) or self.stable[window[-1], right[stop]]):
                return left[:start] + window + right[stop:]
            reach *= 2

    def merge(self, data: bytes) -> list[bytes]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none has a rank."""
        if len(data) > SHORT_WINDOW:
            return self.merge_long(data)
        rank, none = self.ranks.get, len(self.ranks) + 256
        cuts = list(range(len(data) + 1))
        pairs = [rank(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            del pairs[at], cuts[at + 1]
            if at:
                pairs[at - 1] = rank(data[cuts[at - 1]:cuts[at + 1]], none)
            if at < len(pairs):
                pairs[at] = rank(data[cuts[at]:cuts[at + 2]], none)
        return [data[start:stop] for start, stop in pairwise(cuts)]

    def merge_long(self, data: bytes) -> list[bytes]:
        """The same with the pairs in a heap, so that a seam whose window takes in a whole long piece stays cheap."""
        rank, size, pairs = self.ranks.get, len(data), []
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the token that starts at a byte

        def offer(start: int) -> None:
            if start >= 0 and ends[start] < size:
                stop = ends[ends[start]]
                if (found := rank(data[start:stop])) is not None:
                    heappush(pairs, (found, start, stop))

        for start in range(size - 1):
            offer(start)
        while pairs:
            _, start, stop = heappop(pairs)
            middle = ends[start]
            if not 0 < middle < size or ends[middle] != stop:
                continue  # one of the two was merged otherwise meanwhile
            ends[start], ends[middle] = stop, 0
            if stop < size:
                before[stop] = start
            offer(start)
            offer(before[start])
        return [data[start:stop] for start, stop in enumerate(ends) if stop]


def decode_tree(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    """Bytes of a token sequence: halves decoded on their own, then concatenated."""
    if len(ids) <= DECODE_LEAF:
        return b"".join(map(tokens.__getitem__, ids))
    half = len(ids) // 2
    return decode_tree(ids[:half], tokens) + decode_tree(ids[half:], tokens)


def _newer_letters() -> str:
    """After a letter ``'s`` is a piece of its own, after a symbol its two characters part."""
    probe = {bytes([i]): i for i in range(256)} | {b"'s": 256}
    library = tiktoken.Encoding("probe", pat_str=SPLIT_PATTERN, mergeable_ranks=probe, special_tokens={})
    return newer_letters(lambda c: library.encode_ordinary(c + "'s")[-1] != 256)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``: the packed token ids of the whole ``text`` (binary).

    A NULL text counts as empty and gives no ids; a column named ``ids`` is
    replaced; every other column and every row, repeated ones too, stays.
    """
    # The vocabulary is read once and sent to every worker; its size is that of the file.
    vocabulary = docs.sparkSession.sparkContext.broadcast((load_ranks(ranks_path), _newer_letters()))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(*vocabulary.value)
        for texts in batches:
            yield pa.array((encoder.encode(x.as_py() or "") for x in texts), pa.binary())

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the bytes that the packed ``ids`` stand for (NULL ids: no bytes)."""
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        for packed in batches:
            yield pa.array((decode_tree(np.frombuffer(x.as_py() or b"", "<u4").tolist(), tokens)
                            for x in packed), pa.binary())

    return docs.withColumn(decoded, decode(F.col(ids)))


def token_count(ids: str = "token_ids") -> Column:
    return (F.octet_length(ids) / 4).cast("long")
