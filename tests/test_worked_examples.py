"""Small worked examples: made-up matches and catalogs with the expected rows written out."""

import datetime as dt
import json

import pytest

from matchlake import jobs
from matchlake.plans import analytics, catalogs, documents
from matchlake.sources.store import TableStore

from docs import frame, match, participant

DAY1, DAY2 = dt.date(2023, 11, 14), dt.date(2023, 11, 15)
MS1, MS2 = 1700000000000, 1700086400000
PLAYERS = "puuid string, gamename string, tagline string, track_history boolean, last_date_processed date"


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def winners(spark):
    """Two matches of a and b, one with masked statistics, and one without participants."""
    boots = (1001, 0, 0, 0, 0, 0, 0)
    bodies = [
        match(1, [participant("a", items=(1001, 0, 1001, 0, 0, 0, 1002)),
                  participant("b", champion=8, win=False, kills=1, deaths=2, assists=3, goldEarned=7000, items=boots)],
              created=MS1),
        match(2, [participant("a", win=False, kills=1, deaths=4, assists=1, goldEarned=5000),
                  participant("b", champion=9)], created=MS2, duration=1500),
        match(3, [participant("a", items=boots)], mode="STRAWBERRY", queue=1810, created=MS2, duration=600),
        match(4, [], created=MS1)]
    return documents.winning_docs(documents.valid_docs(documents.parse_match_docs(frame(spark, bodies)))).cache()


@pytest.fixture(scope="module")
def facts(winners):
    return documents.fact_rows(winners)


@pytest.fixture(scope="module")
def queues(spark):
    return spark.createDataFrame([(420, "Rift", "Solo")], "queueid int, queue_name string, queue_description string")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1001, "Boots", 300, 1)], "itemid int, item_name string, gold_cost int, item_depth int")


def test_player_performance(facts):
    assert rows(analytics.player_performance(facts)) == [
        ("a", 3, 2, 2 / 3, 9 / 4, 7000.0, 12000.0, 300.0, 11.0),
        ("b", 2, 1, 0.5, 11 / 2, 8000.0, 12000.0, 300.0, 11.0)]


def test_player_history(facts):
    assert rows(analytics.player_history(facts)) == [
        ("a", DAY1, 1, 1, 1.0), ("a", DAY2, 2, 1, 2 / 3), ("b", DAY1, 1, 0, 0.0), ("b", DAY2, 1, 1, 0.5)]


def test_match_distribution(winners):
    assert rows(analytics.match_distribution(documents.match_rows(winners))) == [
        ("1810", 2, 1, 1.0), ("420", 5, 1, 1 / 3), ("420", 6, 2, 2 / 3)]


def test_champion_pool_leaves_masked_picks_out(facts):
    assert rows(analytics.champion_pool_trend(facts)) == [
        ("a", "2023-11", 7, 2, 1, 1.0, 1), ("b", "2023-11", 8, 1, 0, 0.5, 1), ("b", "2023-11", 9, 1, 1, 0.5, 1)]


def test_participant_star_keeps_facts_without_parents(spark, facts, queues):
    people = spark.createDataFrame([("a", "Ann", "x", True, None)], PLAYERS)
    champions = spark.createDataFrame([(7, "Seven", "t")], "championid int, champion_name string, champion_title string")
    star = analytics.participant_star(facts, people, champions, queues)
    assert rows(star, "participantid", "gamename", "track_history", "champion_name", "queue_id", "queue_name", "win") == [
        ("aNA1_1", "Ann", True, "Seven", 420, "Rift", True), ("aNA1_2", "Ann", True, "Seven", 420, "Rift", False),
        ("aNA1_3", "Ann", True, None, 1810, None, True), ("bNA1_1", None, None, None, 420, "Rift", False),
        ("bNA1_2", None, None, None, 420, "Rift", True)]


def test_items_by_holder_slot_and_popularity(winners, items):
    owned = documents.owned_item_rows(winners)
    loadout = analytics.participant_loadout(owned, items)
    assert rows(loadout, "participantid", "item_slot", "itemid", "item_name", "gold_cost", "item_depth") == [
        ("aNA1_1", 0, 1001, "Boots", 300, 1), ("aNA1_1", 2, 1001, "Boots", 300, 1),
        ("aNA1_1", 6, 1002, None, None, None), ("bNA1_1", 0, 1001, "Boots", 300, 1)]
    # a holds the boots twice and won, b holds them once and lost.
    assert rows(analytics.item_popularity(owned, items)) == [(1001, "Boots", 2, 3, 0.5), (1002, None, 1, 1, 1.0)]
    assert rows(analytics.item_slot_usage(documents.item_slots(winners))) == [
        (0, 2, 0.5), (1, 0, 0.0), (2, 1, 0.25), (3, 0, 0.0), (4, 0, 0.0), (5, 0, 0.0), (6, 1, 0.25)]


def test_queue_activity_counts_matches_without_participants(winners, queues):
    assert rows(analytics.queue_daily_activity(winners, queues)) == [
        (DAY1, "420", "Rift", 2, 2), (DAY2, "1810", None, 1, 1), (DAY2, "420", "Rift", 1, 2)]


def _catalog(spark, *builds):
    return spark.createDataFrame([(i, v, json.dumps({"data": d})) for i, (v, d) in enumerate(builds)],
                                 "doc_seq bigint, version string, body string")


def test_item_fields_tags_and_tagged_catalogs(spark):
    def item(tags):
        return {"name": "Boots", "gold": {"total": 300, "base": 1}, "depth": 2, "tags": tags}

    def champion(tags):
        return {"Ahri": {"key": "103", "name": "Ahri", "title": "t", "tags": tags}}

    item_catalog = _catalog(spark, ("14.1", {"1001": item(["Boots"])}),
                            ("14.2", {"1001": item(["Speed", "Speed"]), "1002": {"name": "Cap"}, "x1": item([])}))
    champion_catalog = _catalog(spark, ("14.1", champion(["Mage"])), ("14.2", champion(["Mage", "Support"])))
    versions = spark.createDataFrame([(1, '["14.2", "14.1"]')], "doc_seq bigint, body string")
    current = catalogs.current_catalog_version(versions)
    found = catalogs.catalog_items(item_catalog, current)
    assert rows(found) == [(1001, "Boots", 300, 2), (1002, "Cap", None, None)]
    tags = catalogs.catalog_tags(champion_catalog, item_catalog, versions)
    # Tags of the earlier build stay, and one listed twice is added twice.
    assert rows(tags) == [("champion", 103, "Mage"), ("champion", 103, "Support"), ("item", 1001, "Boots"),
                          ("item", 1001, "Speed"), ("item", 1001, "Speed")]
    tagged = catalogs.tagged_catalogs(catalogs.catalog_champions(champion_catalog, current), found, tags.distinct())
    assert rows(tagged) == [("champion", 103, "Ahri", "Mage"), ("champion", 103, "Ahri", "Support"),
                            ("item", 1001, "Boots", "Boots"), ("item", 1001, "Boots", "Speed"), ("item", 1002, "Cap", None)]


def _landed(spark, folder, bodies, **tables):
    frame(spark, bodies).write.parquet(f"{folder}/match_docs.parquet")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_frontier_goes_on_from_the_players_that_the_backfill_stamped(spark, scratch):
    root = _landed(
        spark, scratch / "landed", [match(1, [participant("a")])],
        player_state=spark.createDataFrame([("s", "Seed", "T", False, None), ("t", "Other", "T", False, None)], PLAYERS),
        seed_accounts=spark.createDataFrame([("Seed", "#T")], "gamename string, tagline string"),
        accounts=spark.createDataFrame([("Seed", "T", "s")], "gamename string, tagline string, puuid string"),
        match_history=spark.createDataFrame([(p, "NA1_9", dt.datetime(2024, 1, 1)) for p in "st"],
                                            "puuid string, matchid string, listed_at timestamp"))
    target = str(scratch / "tables")
    assert rows(jobs.backfill_tracked_players(spark, root, target), "puuid", "matchid") == [("s", "NA1_9")]
    assert rows(jobs.expand_player_frontier(spark, root, rounds=3, target=target)) == [(1, "t", "NA1_9", 0)]
    assert jobs.expand_player_frontier(spark, root, rounds=3, target=target).count() == 0
    assert rows(TableStore(spark, target).read("players"), "puuid", "track_history") == [("s", True), ("t", False)]


def test_stream_job_resumes_in_its_target_folder(spark, scratch):
    root = _landed(spark, scratch / "landed", [match(1, [participant("a")])],
                   player_state=spark.createDataFrame([], PLAYERS))
    target = str(scratch / "ingest")
    counts = lambda: {r.table_name: r.row_count for r in jobs.incremental_ingest(spark, root, target).collect()}
    assert counts()["matches"] == 1
    frame(spark, [match(2, [participant("b")])], start=5).write.mode("append").parquet(f"{root}/match_docs.parquet")
    assert counts()["matches"] == 2
    number = TableStore(spark, f"{target}/tables").next_number("matches")
    assert counts()["players"] == 2 and TableStore(spark, f"{target}/tables").next_number("matches") == number
