"""Very long texts cost time in proportion to their length.

All texts and credentials are made up for the tests.
"""

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from rookline.llm import bpe_tree, notice_scan, secret_index


def seconds(work, *given):
    start = time.perf_counter()
    work(*given)
    return time.perf_counter() - start


@pytest.fixture(scope="module")
def encoder():
    return bpe_tree.TreeEncoder(bpe_tree.load_ranks(bpe_tree.multilingual_ranks()))


def test_a_heap_merges_as_a_search_does(encoder):
    for data in (b"|" + b"-" * 200, b"ab" * 120, "Überraschungsgäste und Straßen".encode() * 7, b"=-=--=" * 40, b"q"):
        assert len(data) <= bpe_tree.SHORT_WINDOW and encoder.merge_long(data) == encoder.merge(data)


def test_a_long_shifted_run_of_symbols_is_encoded(encoder):
    short, long = ("|" + "-" * size for size in (50_000, 200_000))
    assert seconds(encoder.tree, long.encode()) < 10 * seconds(encoder.tree, short.encode())
    assert b"".join(encoder.tree(long.encode())) == long.encode()


def test_thousands_of_notices_in_one_text():
    finder = notice_scan.NoticeFinder([*notice_scan.PHRASES, *notice_scan.NOTICES])
    notice = b"Licensed undr the Apache License, Version 2.0. All rights reserved.\n"
    n_words, places = finder.find(notice * 6_000)
    assert n_words == 66_000 and {p["first_word"] % 11 for p in places} == {0, 8}
    assert [p["first_word"] for p in places if p["label"] == "apache"] == list(range(0, n_words, 11))
    assert seconds(finder.find, notice * 6_000) < 8 * seconds(finder.find, notice * 2_000)


def test_thousands_of_secrets_in_one_text(spark):
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(16_000)]
    text = "ä🙂 ".join(digests) + " token=" + digests[0]
    found = secret_index.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")) \
        .withColumn("clean", secret_index.redact(F.col("text"), F.col("secrets")))
    start = time.perf_counter()
    row = found.first()
    assert time.perf_counter() - start < 30
    assert [(s["start"], s["stop"]) for s in row["secrets"] if s["kind"] == "hex"] == [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
    assert row["clean"] == "ä🙂 ".join(["<hex>"] * 16_000) + " <assign>"
