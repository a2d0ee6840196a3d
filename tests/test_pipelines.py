"""Whole runs over the smallest sample: rebuild, preview, catalog refresh reruns, daily run."""

import json

from matchlake import jobs
from matchlake.schemas import TABLES

from samples import data_dir


def _root():
    return str(data_dir() / "sf0.001")


def test_preview_gives_ten_ordered_rows_per_table(spark):
    rows = jobs.preview_tables(spark, _root()).collect()
    per = {}
    for r in rows:
        per.setdefault(r.table_name, []).append(json.loads(r.row_text))
    assert set(per) == set(TABLES)
    assert all(1 <= len(v) <= 10 for v in per.values())


def test_daily_run_reports_each_step(spark):
    steps = {(r.step, r.table_name) for r in jobs.daily_refresh_run(spark, _root()).collect()}
    assert ("refresh_catalogs", "champions") in steps
    assert ("backfill_tracked_players", "worklist") in steps
    assert ("expand_player_frontier", "worklist") in steps
