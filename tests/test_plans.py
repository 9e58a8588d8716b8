"""Physical plans: one shuffle of archive lines, pruned scans, no Python in reports."""

import re

from rookline.operators import analytics, scan
from rookline.plans import reports
from rookline.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_shuffles_lines_once(spark, sf_tiny):
    plan = _plan(scan.encoded_games(read_table(spark, sf_tiny, "pgn_lines")))
    assert len(re.findall(r"Exchange hashpartitioning\(archive#\d+, group#\d+L?, \d+\), REPARTITION_BY_COL", plan)) == 1
    assert "Union" not in plan


def test_reports_prune_columns(spark, sf_tiny):
    games = read_table(spark, sf_tiny, "games")
    plan = _plan(analytics.common_openings(games))
    assert "ReadSchema: struct<opening:string>" in plan
    plan = _plan(analytics.ratings(games))
    assert "ReadSchema: struct<white_elo:int,black_elo:int>" in plan


def test_reports_stay_in_the_jvm(spark, sf_tiny):
    for job in [reports.common_openings, reports.opening_winrates, reports.ratings, reports.elo_diff_winrates,
                reports.opening_popularity_by_dataset, reports.eco_opening_names, reports.encode_games]:
        plan = _plan(job(spark, sf_tiny))
        assert "EvalPython" not in plan and "MapInPandas" not in plan, job.__name__


def test_ingest_reads_only_the_chosen_archives(spark, sf_tiny):
    from rookline.operators import ingest
    lines = read_table(spark, sf_tiny, "pgn_lines")
    plan = _plan(ingest.games_of_archives(lines, {"rated_standard_2024-01": 1, "rated_standard_2024-02": 2}))
    assert re.search(r"PushedFilters: \[[^\]]*In\(archive, \[rated_standard_2024-01\.pgn\.zst,rated_standard_2024-02\.pgn\.zst", plan)


def test_partition_pruning_on_store_batches(spark, tmp_path_factory, sf_tiny):
    from rookline.sources.store import GameStore
    store = GameStore(spark, str(tmp_path_factory.mktemp("prune"))).open()
    games = read_table(spark, sf_tiny, "games").where("dataset_id is not null")
    store.append_games(games.drop("id"), [r[0] for r in games.select("dataset_id").distinct().collect()])
    store.drop_games([7])
    plan = _plan(store.games())
    assert "PartitionFilters: [" in plan and "dataset_id" in plan.split("PartitionFilters: [")[1].split("]")[0]
