"""Plan shape: JVM-only expressions, no cartesian products, broadcast catalogs."""

from matchlake import jobs

from samples import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark):
    root = str(data_dir() / "sf0.001")
    for name in ("participant_facts", "player_performance", "participant_star", "champion_synergy", "upsert_players"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_catalogs_are_broadcast_into_fact_joins(spark):
    root = str(data_dir() / "sf0.001")
    plan = _plan(jobs.participant_loadout(spark, root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_parse_reads_only_needed_columns(spark):
    root = str(data_dir() / "sf0.001")
    plan = jobs.hourly_activity_heatmap(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_seq:bigint,body:string>" in plan
