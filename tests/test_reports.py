"""Reports on made-up games that the bundled tables don't hold: shared dataset names, approximate counts."""

from rookline.operators import analytics, approx
from rookline.sources.tables import DATASETS_SCHEMA, GAMES_SCHEMA, read_table


def test_datasets_of_one_name_count_together(spark):
    games = spark.createDataFrame([(i, 2, 1, 1, 1, opening, 60, dataset) for i, (opening, dataset) in enumerate(
        [("A", 1)] * 60 + [("A", 2)] * 60 + [("B", 2)] * 30 + [("C", 9)] * 500)], GAMES_SCHEMA)
    datasets = spark.createDataFrame([(1, "m", None, None), (2, "m", None, None), (3, "empty", None, None)], DATASETS_SCHEMA)
    assert [tuple(r)[:3] for r in analytics.opening_winrates_by_dataset(games, datasets).collect()] == [("m", "A", 120)]
    assert sorted(map(tuple, analytics.opening_popularity_by_dataset(games, datasets).collect())) == [("m", 1, "A", 120, 0.8), ("m", 2, "B", 30, 0.2)]
    assert sorted(map(tuple, analytics.opening_trend_by_month(games, datasets).collect())) == [
        ("m", 1, "C", 0, 0.0), ("m", 2, "A", 120, 0.8), ("m", 3, "B", 30, 0.2)]


def test_approximate_counts_stay_within_their_bounds(spark, sf_small):
    games = read_table(spark, sf_small, "games")
    n, true = games.count(), {r["opening"]: r["count"] for r in games.groupBy("opening").count().collect()}
    found = {r["opening"]: r["games_estimate"] for r in approx.heavy_openings(games).collect()}
    tenth = sorted(true.values())[-10]
    assert len(found) == 10 and all(abs(true[name] - estimate) <= 0.001 * n for name, estimate in found.items())
    assert {name for name, count in true.items() if count > tenth + 0.002 * n} <= set(found)
    assert approx.heavy_openings(games.limit(0)).isEmpty()
    nameless = approx.heavy_openings(games.where("opening is null")).collect()
    assert [tuple(r) for r in nameless] == [(None, true[None])]
