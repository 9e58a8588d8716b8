"""Code tables: every distinct raw text of a tag and the code it encodes to.

They show how the encoders treat the texts that actually occur, so an
odd spelling in new data is visible before it turns into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookline.functions import codecs


def result_codes(parsed: DataFrame) -> DataFrame:
    """Per raw Result text (NULL when absent): records and code."""
    per = parsed.groupBy(F.col("result").alias("raw")).agg(F.count("*").alias("records"))
    return per.select("raw", "records", codecs.encode_result("raw").alias("code"))


def elo_codes(parsed: DataFrame) -> DataFrame:
    """Per raw rating text, both colours pooled: occurrences and code."""
    pooled = parsed.select(F.explode(F.array("white_elo", "black_elo")).alias("raw"))
    per = pooled.groupBy("raw").agg(F.count("*").alias("occurrences"))
    return per.select("raw", "occurrences", codecs.encode_elo("raw").alias("code"))


def eco_codes(requests: DataFrame) -> DataFrame:
    per = requests.groupBy(F.col("eco").alias("raw")).agg(F.count("*").alias("requests"))
    return per.select("raw", "requests", codecs.encode_eco("raw").alias("code"))


def time_control_codes(requests: DataFrame) -> DataFrame:
    per = requests.groupBy(F.col("time_control").alias("raw")).agg(F.count("*").alias("requests"))
    return per.select("raw", "requests", codecs.encode_time_control("raw").alias("code"))
