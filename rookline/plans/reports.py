"""Read-only jobs over a folder of tables: each takes ``(spark, folder)``.

``folder`` holds one Parquet table per name (``games.parquet``,
``datasets.parquet``, ``pgn_lines.parquet``, ...). Each job reads what
it needs with the fixed schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookline.operators import analytics, approx, codec_tables, datasets, quality, sampling, scan
from rookline.sources.tables import read_table


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "games")


def _datasets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "datasets")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pgn_lines")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_requests")


# Archive scans ---------------------------------------------------------------

def pgn_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan.scan_records(_lines(spark, folder))


def pgn_parse_headers(spark: SparkSession, folder: str) -> DataFrame:
    return scan.parsed_games(_lines(spark, folder))


def encode_games(spark: SparkSession, folder: str) -> DataFrame:
    return scan.encoded_games(_lines(spark, folder))


def encode_result(spark: SparkSession, folder: str) -> DataFrame:
    return codec_tables.result_codes(scan.parsed_games(_lines(spark, folder)))


def encode_elo(spark: SparkSession, folder: str) -> DataFrame:
    return codec_tables.elo_codes(scan.parsed_games(_lines(spark, folder)))


def encode_eco(spark: SparkSession, folder: str) -> DataFrame:
    return codec_tables.eco_codes(_requests(spark, folder))


def encode_time_control(spark: SparkSession, folder: str) -> DataFrame:
    return codec_tables.time_control_codes(_requests(spark, folder))


def archive_opening_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.common_openings(scan.encoded_games(_lines(spark, folder)))


# Store reports ---------------------------------------------------------------

def common_openings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.common_openings(_games(spark, folder))


def opening_winrates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.opening_winrates(_games(spark, folder))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ratings(_games(spark, folder))


def elo_diff_winrates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.elo_diff_winrates(_games(spark, folder))


def game_count(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.game_count(_games(spark, folder))


def decode_result(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.decode_result_table(_games(spark, folder))


def decode_eco(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.decode_eco_table(_games(spark, folder))


def decode_time_control(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.decode_time_control_table(_games(spark, folder))


def decode_games(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.decode_games(_games(spark, folder))


def eco_opening_names(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.eco_opening_names(_games(spark, folder))


def time_control_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.time_control_distribution(_games(spark, folder))


def speed_class_winrates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.speed_class_winrates(_games(spark, folder))


def eco_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.eco_code_counts(_games(spark, folder))


def rating_band_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_band_outcomes(_games(spark, folder))


def ratings_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ratings_by_dataset(_games(spark, folder), _datasets(spark, folder))


def game_count_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.game_count_by_dataset(_games(spark, folder), _datasets(spark, folder))


def opening_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.opening_rating_profile(_games(spark, folder))


def opening_winrates_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.opening_winrates_by_dataset(_games(spark, folder), _datasets(spark, folder))


def opening_popularity_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.opening_popularity_by_dataset(_games(spark, folder), _datasets(spark, folder))


def white_advantage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.white_advantage_by_month(_games(spark, folder), _datasets(spark, folder))


def opening_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.opening_trend_by_month(_games(spark, folder), _datasets(spark, folder))


def draw_rate_by_rating_and_speed(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.draw_rate_by_rating_and_speed(_games(spark, folder))


def elo_diff_winrates_by_speed(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.elo_diff_winrates_by_speed(_games(spark, folder))


# Registry views --------------------------------------------------------------

def dataset_list(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.dataset_list(_datasets(spark, folder))


def dataset_total(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.dataset_total(_datasets(spark, folder))


def dataset_audit(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.dataset_audit(_datasets(spark, folder), _games(spark, folder))


# Landing-area checks -----------------------------------------------------------

def archive_ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.archive_ingest_stats(_lines(spark, folder), _datasets(spark, folder))


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingest_quality_report(_lines(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_records(scan.scan_records(_lines(spark, folder)))


# Samples -----------------------------------------------------------------------

UNIFORM_SAMPLE_SIZE = 1000
PER_DATASET_SAMPLE_SIZE = 100


def uniform_sample(spark: SparkSession, folder: str, k: int = UNIFORM_SAMPLE_SIZE,
                   seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    return sampling.uniform_sample(_games(spark, folder), k, seed, identity=["id"])


def sample_per_dataset(spark: SparkSession, folder: str, k: int = PER_DATASET_SAMPLE_SIZE,
                       seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    return sampling.sample_per_group(_games(spark, folder), "dataset_id", k, seed, identity=["id"])


# Approximate summaries -----------------------------------------------------------

def approx_opening_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_openings(_games(spark, folder))


def approx_distinct_openings(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_openings(_games(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.rating_quantiles(_games(spark, folder))


def late_games_by_archive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_games_by_archive(_lines(spark, folder))
