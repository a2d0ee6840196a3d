"""Job entry points: each takes a session and the folder of landed inputs.

A job reads the landed tables it needs from ``root`` (``<root>/<table>.parquet``)
and returns its result as a DataFrame. Jobs that maintain tables also write
them, under the warehouse folder of the session (see ``matchlake.session``),
and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans import (analytics, approx, catalogs, daily, dashboard, documents, graphs, history, itemsets, loads, models,
                             players, profile, quality, ratings, recommend, removals, roles, sequences, teams)
from matchlake.plans.landing import Landing
from matchlake.schemas import TABLES
from matchlake.session import as_of_date, run_folder
from matchlake.sources.landed import input_path, spread
from matchlake.sources.store import TableStore


# Match documents and tables built from them.

def match_rows(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).matches


def participant_facts(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).facts


def participant_item_rows(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).item_rows


def invalid_match_documents(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).rejects


def duplicate_match_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.duplicate_match_documents(Landing(spark, root).parsed)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return documents.late_arrivals(Landing(spark, root).parsed)


def upsert_players(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return players.upsert_players(land.table("player_state"), documents.player_occurrences(land.valid))


def known_matches(spark: SparkSession, root: str) -> DataFrame:
    return players.known_matches(Landing(spark, root).facts)


def stale_players(spark: SparkSession, root: str) -> DataFrame:
    return players.stale_players(Landing(spark, root).table("player_state"), as_of_date(spark))


def next_stale_players(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return players.next_stale_players(Landing(spark, root).table("player_state"), as_of_date(spark), k)


def resolve_seed_accounts(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return players.resolve_seed_accounts(land.table("seed_accounts"), land.table("accounts"))


# Catalogs.

def current_catalog_version(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).current_version.select("version", "doc_seq")


def catalog_champions(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).champions


def catalog_items(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).items


def catalog_queues(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).queues


def catalog_tags(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).tags


def tagged_catalogs(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return catalogs.tagged_catalogs(land.champions, land.items, land.tags)


def catalog_version_diff(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return catalogs.catalog_version_diff(land.table("champion_catalog"), land.table("item_catalog"))


def item_cost_history(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.item_cost_history(Landing(spark, root).table("item_catalog"))


# Analytics over facts.

def player_performance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_performance(Landing(spark, root).fact_rows)


def player_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_history(Landing(spark, root).fact_rows)


def match_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.match_distribution(Landing(spark, root).matches)


def champion_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.champion_win_rates(Landing(spark, root).fact_rows)


def champion_role_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.champion_role_stats(Landing(spark, root).fact_rows)


def champion_tag_win_rates(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return analytics.champion_tag_win_rates(land.fact_rows, land.tags)


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return analytics.item_popularity(documents.owned_item_rows(land.winners), land.items)


def item_slot_usage(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return analytics.item_slot_usage(documents.item_slots(land.winners))


def queue_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return analytics.queue_daily_activity(land.winners, land.queues)


def daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_active_players(Landing(spark, root).fact_rows)


def new_players_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.new_players_per_day(Landing(spark, root).fact_rows)


def player_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_retention_cohorts(Landing(spark, root).fact_rows)


def kda_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return analytics.kda_leaderboard(Landing(spark, root).fact_rows)


def top_players_per_champion(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_players_per_champion(Landing(spark, root).fact_rows)


def player_champion_mastery(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_champion_mastery(Landing(spark, root).fact_rows)


def gold_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return analytics.gold_per_minute(Landing(spark, root).fact_rows)


def damage_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.damage_share(Landing(spark, root).fact_rows)


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.match_summary(documents.match_fact_summary(Landing(spark, root).winners))


def participant_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.participant_count_anomalies(documents.match_fact_summary(Landing(spark, root).winners))


def hourly_activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_activity_heatmap(Landing(spark, root).matches)


def game_length_by_patch(spark: SparkSession, root: str) -> DataFrame:
    return analytics.game_length_by_patch(Landing(spark, root).matches)


def patch_champion_trends(spark: SparkSession, root: str) -> DataFrame:
    return analytics.patch_champion_trends(Landing(spark, root).fact_rows)


def champion_pool_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.champion_pool_trend(Landing(spark, root).fact_rows)


def participant_star(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    land.keep_parsed()  # names come from every document, facts from each match's last one
    stored = players.upsert_players(land.table("player_state"), documents.player_occurrences(land.valid))
    return analytics.participant_star(land.fact_rows, stored, land.champions, land.queues)


def participant_loadout(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return analytics.participant_loadout(documents.owned_item_rows(land.winners), land.items)


def champion_item_sets(spark: SparkSession, root: str) -> DataFrame:
    return itemsets.champion_item_sets(documents.item_slots(Landing(spark, root).winners))


def patch_change_impact(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    catalog = land.table("champion_catalog"), land.table("item_catalog")
    return catalogs.patch_change_impact(catalogs.catalog_version_diff(*catalog), catalogs.two_newest_builds(*catalog),
                                        documents.item_slots(land.winners))


def player_elo_ratings_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ratings.player_elo_ratings_by_day(Landing(spark, root).fact_rows)


def adjusted_champion_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return ratings.adjusted_champion_win_rates(Landing(spark, root).fact_rows)


def recommend_champions(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommend_champions(Landing(spark, root).fact_rows)


def infer_missing_roles(spark: SparkSession, root: str) -> DataFrame:
    winners = Landing(spark, root).winners
    return roles.infer_missing_roles(documents.participant_facts(winners.filter(F.col("game_mode") == roles.ROLE_MODE)))


def document_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.document_field_profile(spread(Landing(spark, root).table("match_docs")))


# Work selection against history listings.

def _store(spark: SparkSession, job: str, target: str | None) -> TableStore:
    """The tables below ``target``, which last between runs, or those of a new run folder."""
    return TableStore(spark, target or run_folder(spark, job))


def _players(land: Landing, store: TableStore) -> DataFrame:
    """Players as the last step left them in the store; the landed player states at first."""
    return store.read("players") if store.exists("players") else land.table("player_state")


def _known(land: Landing) -> DataFrame:
    return players.known_matches(land.facts)


WORKLIST = "puuid string, matchid string, rank int"
PAGED_WORKLIST = "puuid string, matchid string, rank int, page int"


def sync_recent_matches(spark: SparkSession, root: str) -> DataFrame:
    """Lists unseen ids among each stale player's 20 newest and stamps those players.

    Writes the worklist, then the stamped players, under a new run folder.
    """
    land = Landing(spark, root)
    work, stamped = history.sync_recent_matches(land.table("player_state"), land.table("match_history"),
                                                _known(land), as_of_date(spark))
    store = TableStore(spark, run_folder(spark, "sync_recent_matches"))
    store.replace("worklist", work.select("puuid", "matchid", "rank"))
    store.replace("players", stamped)
    return store.read("worklist", WORKLIST)


def backfill_tracked_players(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Pages the resolved seeds' histories until caught up; marks them tracked and stamped.

    With ``target``, players are read from and written to the tables in that folder.
    """
    land = Landing(spark, root)
    store = _store(spark, "backfill_tracked_players", target)
    resolved = players.resolve_seed_accounts(land.table("seed_accounts"), land.table("accounts"))
    work, updated = history.backfill_tracked_players(resolved, _players(land, store),
                                                     land.table("match_history"), _known(land), as_of_date(spark))
    store.replace("backfill_worklist", work)
    store.replace("players", updated)
    return store.read("backfill_worklist", PAGED_WORKLIST)


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return history.history_gaps(history.paged_history(land.table("match_history"), _known(land)))


def unseen_history_matches(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return history.unseen_history_matches(land.table("match_history"), _known(land))


def tracked_player_coverage(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return history.tracked_player_coverage(land.table("player_state"), land.table("match_history"), _known(land))


def expand_player_frontier(spark: SparkSession, root: str, rounds: int = 50, k: int = 1,
                           target: str | None = None) -> DataFrame:
    """Rounds of picking stale players and listing their new matches; writes players and the list.

    With ``target``, players are read from and written to the tables in that folder.
    """
    land = Landing(spark, root)
    store = _store(spark, "expand_player_frontier", target)
    listed, final_players = history.expand_player_frontier(
        _players(land, store), land.table("match_history"), _known(land), land.matches.select("matchid"),
        land.facts.select("puuid", "matchid"), as_of_date(spark), rounds=rounds, k=k)
    store.replace("frontier_worklist", listed)
    store.replace("players", final_players)
    return store.read("frontier_worklist", "round int, puuid string, matchid string, rank int")


# Loads into warehouse tables.

def _match_load(spark: SparkSession, land: Landing, store: TableStore, with_players: bool = True) -> None:
    if with_players:
        store.replace("players", loads.stored_players(land.table("player_state")))
    loads.load_match_batch(store, spread(land.table("match_docs")))


def load_match_batch(spark: SparkSession, root: str) -> DataFrame:
    """Loads every landed document over the stored players; row counts of the written tables."""
    land = Landing(spark, root)
    store = TableStore(spark, run_folder(spark, "load_match_batch"))
    _match_load(spark, land, store)
    return loads.table_counts(store, loads.MATCH_TABLES)


def _catalog_tables(land: Landing, column: str) -> dict[str, DataFrame]:
    tables = loads.catalog_build_tables(land.table, land.current_version, column)
    tables["queue_ids"] = (catalogs.previous_queue_table(land.table("queue_catalog")) if column == "previous"
                           else land.queues)
    return tables


def refresh_catalogs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merges the current build's catalogs over the stored ones; row counts per table.

    Stored are the tables in the folder ``target``, or where it has none, those
    built from the previous build.
    """
    land = Landing(spark, root)
    store = _store(spark, "refresh_catalogs", target)
    for name, df in _catalog_tables(land, "previous").items():
        if not store.exists(name):
            store.replace(name, df)
    stored = {n: store.read(n) for n in loads.CATALOG_TABLES}
    for name, df in loads.merge_catalogs(stored, _catalog_tables(land, "version")).items():
        store.replace(name, df)
    return loads.table_counts(store, loads.CATALOG_TABLES)


def _rebuilt(spark: SparkSession, land: Landing, job: str) -> TableStore:
    store = TableStore(spark, run_folder(spark, job))
    loads.create_empty_tables(store)
    stored = {n: store.read(n) for n in loads.CATALOG_TABLES}
    for name, df in loads.merge_catalogs(stored, _catalog_tables(land, "version")).items():
        store.replace(name, df)
    _match_load(spark, land, store, with_players=False)
    return store


def rebuild_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Recreates the nine tables empty and loads every landed input; row counts per table."""
    store = _rebuilt(spark, Landing(spark, root), "rebuild_star_schema")
    return loads.table_counts(store, list(TABLES))


def _built_tables(spark: SparkSession, root: str, job: str) -> dict[str, DataFrame]:
    store = _rebuilt(spark, Landing(spark, root), job)
    return {n: loads.public_columns(store.read(n)) for n in TABLES}


def preview_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.preview_tables(_built_tables(spark, root, "preview_tables"))


def width_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.width_violations(_built_tables(spark, root, "width_violations"))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    store = TableStore(spark, run_folder(spark, "foreign_key_violations"))
    stored = {n: store.read(n) for n in loads.CATALOG_TABLES}
    for name, df in loads.merge_catalogs(stored, _catalog_tables(land, "version")).items():
        store.replace(name, df)
    _match_load(spark, land, store)
    t = {n: loads.public_columns(store.read(n)) for n in TABLES}
    return quality.foreign_key_violations(t, t["matches"])


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key checks over tables built from raw rows, before any deduplication."""
    land = Landing(spark, root)
    occ = documents.player_occurrences(land.valid)
    current = land.current_version
    champs = catalogs.champion_entries(land.table("champion_catalog").join(
        F.broadcast(current.select("version")), "version", "left_semi"))
    items = catalogs.item_entries(land.table("item_catalog").join(
        F.broadcast(current.select("version")), "version", "left_semi"))
    raw_facts = occ.select(F.concat("puuid", "matchid").alias("participantid"))
    tables = {
        "players": land.table("player_state").select("puuid").unionByName(occ.select("puuid")),
        "matches": land.valid.select("matchid"),
        "match_participants": raw_facts,
        "champions": champs.select(F.col("id").alias("championid")),
        "items": items.select(F.col("id").alias("itemid")),
        "queue_ids": catalogs.queue_feed_rows(land.table("queue_catalog")).select("queueid"),
    }
    return quality.primary_key_violations(tables)


def export_to_sql_database(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Writes the four match tables to a SQL database over JDBC and reads their counts back.

    Without ``url`` an in-process Derby database is used, which no other process sees.
    """
    from matchlake.sources import jdbc

    land = Landing(spark, root)
    store = TableStore(spark, run_folder(spark, "export_to_sql_database"))
    _match_load(spark, land, store)
    tables = {n: loads.public_columns(store.read(n)) for n in
              ("players", "matches", "match_participants", "participant_items")}
    return jdbc.round_trip(spark, tables, url)


def daily_refresh_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The daily run: refresh catalogs, back-fill the seeds, then 50 frontier rounds.

    All steps work on the tables in the folder ``target``: name the same one every
    day to go on from the last run, or none to start from the landed player states.
    Returns one row per step and written table with its row count.
    """
    target = target or run_folder(spark, "daily_refresh_run")
    rows = [("refresh_catalogs", r["table_name"], r["row_count"])
            for r in refresh_catalogs(spark, root, target).collect()]
    rows.append(("backfill_tracked_players", "worklist", backfill_tracked_players(spark, root, target).count()))
    rows.append(("expand_player_frontier", "worklist", expand_player_frontier(spark, root, target=target).count()))
    return spark.createDataFrame(rows, "step string, table_name string, row_count bigint")


def consecutive_daily_runs(spark: SparkSession, root: str, dates: Sequence[dt.date] | None = None,
                           target: str | None = None) -> DataFrame:
    """Daily backfill and refresh on several days in a row, each loading the matches it selects.

    ``dates`` are by default the five days from the processing date on. With
    ``target``, a later call goes on from the tables that the last one left there.
    """
    land = Landing(spark, root)
    store = _store(spark, "consecutive_daily_runs", target)
    if not store.exists("players"):
        store.replace("players", loads.stored_players(land.table("player_state")))
    first = as_of_date(spark)
    dates = dates or [first + dt.timedelta(days=n) for n in range(5)]
    resolved = players.resolve_seed_accounts(land.table("seed_accounts"), land.table("accounts"))
    return daily.daily_runs(store, land.table("match_docs"), land.table("match_history"), resolved, list(dates))


def refresh_dashboard_tables(spark: SparkSession, root: str, dates: Sequence[dt.date] | None = None,
                             target: str | None = None) -> DataFrame:
    """Refreshes the stored summary tables once for each date, then with all documents.

    A refresh sees the documents landed before its date; by default these are the
    three days before the processing date. With ``target``, a later call goes on from
    the tables there; ``dashboard.summary_table`` reads them.
    """
    land = Landing(spark, root)
    store = _store(spark, "refresh_dashboard_tables", target)
    today = as_of_date(spark)
    dates = [today - dt.timedelta(days=n) for n in (3, 2, 1)] if dates is None else sorted(dates)
    ends = [dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in dates] + [None]
    rows = [(n, *r) for n, end in enumerate(ends, 1)
            for r in dashboard.refresh(store, spread(land.table("match_docs")), end).collect()]
    return spark.createDataFrame(rows, "refresh int, table_name string, inserted bigint, updated bigint, deleted bigint, row_count bigint")


def _loaded(spark: SparkSession, land: Landing, job: str, target: str | None) -> TableStore:
    """The match tables in ``target``, loaded from all landed documents where there are none."""
    store = _store(spark, job, target)
    if not store.exists("rejects"):
        _match_load(spark, land, store)
    return store


def erase_players(spark: SparkSession, root: str, puuids: Sequence[str] | None = None,
                  target: str | None = None) -> DataFrame:
    """Erases players (by default those that the seed accounts resolve to) from the stored tables for good."""
    land = Landing(spark, root)
    store = _loaded(spark, land, "erase_players", target)
    ids = (players.resolve_seed_accounts(land.table("seed_accounts"), land.table("accounts")) if puuids is None
           else spark.createDataFrame([(p,) for p in puuids], "puuid string"))
    return removals.erase_players(store, ids)


def retract_documents(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc),
                      end: dt.datetime = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc),
                      target: str | None = None) -> DataFrame:
    """Takes back the documents landed from ``start`` up to ``end`` and rebuilds what they had a part in."""
    land = Landing(spark, root)
    store = _loaded(spark, land, "retract_documents", target)
    return removals.retract_documents(store, land.table("match_docs"), land.table("player_state"), start, end)


# Streams. ``target`` names a folder of the job's own for its tables and progress:
# a run with the same one reads only documents that landed since the last.

def _stream_root(spark: SparkSession, job: str, target: str | None) -> tuple[TableStore, str]:
    folder = target or run_folder(spark, job)
    return TableStore(spark, f"{folder}/tables"), f"{folder}/checkpoint"


def incremental_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Streams the landed documents into the four match tables; row counts after all input."""
    from matchlake.streaming import ingest

    land = Landing(spark, root)
    store, ckpt = _stream_root(spark, "incremental_ingest", target)
    ingest.incremental_ingest(spark, input_path(root, "match_docs"), store, ckpt, land.table("player_state"))
    return loads.table_counts(store, loads.MATCH_TABLES)


def hourly_match_counts_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from matchlake.streaming import ingest

    Landing(spark, root)
    store, ckpt = _stream_root(spark, "hourly_match_counts_stream", target)
    ingest.hourly_match_counts_stream(spark, input_path(root, "match_docs"), store, ckpt)
    return store.read("hourly_match_counts", "hour timestamp, queueid string, matches bigint")


def live_champion_pick_rates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from matchlake.streaming import ingest

    Landing(spark, root)
    store, ckpt = _stream_root(spark, "live_champion_pick_rates", target)
    ingest.live_champion_pick_rates(spark, input_path(root, "match_docs"), store, ckpt)
    return store.read("live_champion_picks", "hour timestamp, championid int, picks bigint, wins bigint")


def streaming_reject_monitor(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from matchlake.streaming import ingest

    Landing(spark, root)
    store, ckpt = _stream_root(spark, "streaming_reject_monitor", target)
    ingest.streaming_reject_monitor(spark, input_path(root, "match_docs"), store, ckpt)
    return ingest.rejects_per_hour(store.read("quarantine", "doc_seq bigint, reason string, body string, landed_at timestamp"))


# Sequences, teams, graphs, estimates and models.

def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return sequences.win_streaks(Landing(spark, root).fact_rows)


def player_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sequences.player_sessions(Landing(spark, root).fact_rows)


def player_name_changes(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    return sequences.player_name_changes(documents.player_occurrences(land.valid))


def anomalous_performances(spark: SparkSession, root: str) -> DataFrame:
    return sequences.anomalous_performances(Landing(spark, root).fact_rows)


def frequent_duos(spark: SparkSession, root: str) -> DataFrame:
    return teams.frequent_duos(Landing(spark, root).fact_rows)


def champion_synergy(spark: SparkSession, root: str) -> DataFrame:
    return teams.champion_synergy(Landing(spark, root).fact_rows)


def champion_matchups(spark: SparkSession, root: str) -> DataFrame:
    return teams.champion_matchups(Landing(spark, root).fact_rows)


def player_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.player_components(Landing(spark, root).fact_keys)


def seed_distance(spark: SparkSession, root: str) -> DataFrame:
    land = Landing(spark, root)
    sources = land.table("player_state").filter(F.col("track_history")).select("puuid")
    return graphs.seed_distance(land.fact_keys, sources)


def player_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.player_influence_rank(Landing(spark, root).fact_keys)


def approx_distinct_players_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_players_per_day(Landing(spark, root).fact_rows)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_duration_quantiles(Landing(spark, root).matches)


def approx_top_champions(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_champions(Landing(spark, root).fact_rows)


def approx_kda_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_kda_percentiles(Landing(spark, root).fact_rows)


def win_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    return models.win_prediction_model(Landing(spark, root).fact_rows)


def draft_win_model(spark: SparkSession, root: str) -> DataFrame:
    return models.draft_win_model(Landing(spark, root).fact_rows)


def playstyle_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.playstyle_clusters(Landing(spark, root).fact_rows)


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_risk_model(Landing(spark, root).fact_rows)
