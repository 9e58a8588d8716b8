"""Outcome network: gradients, training behaviour, scoring and requests."""

import tempfile
import tracemalloc

import numpy as np
import pytest

from rookline.learning import features


class _NoDropout:
    def random(self, shape):
        return np.ones(shape)


def test_request_validation(spark):
    # Made-up prediction requests with bad inputs.
    rows = [(1, 1500, 1500, "B40", "180+2"), (2, 1500, 1500, "Z99", "-"), (3, 1500, 1500, "A00", "abc"),
            (4, None, 1500, "c60", "300"), (5, 65000, -5, "E99", "1+2+3")]
    df = spark.createDataFrame(rows, "request_id long, white_elo int, black_elo int, eco string, time_control string")
    got = {r["request_id"]: (r["eco_code"], r["time_control_seconds"], r["error"])
           for r in features.validate_requests(df).collect()}
    assert got == {1: (140, 260, None), 2: (None, None, "bad eco"), 3: (0, None, "bad time control"),
                   4: (260, 300, "missing rating"), 5: (499, 81, None)}
