"""Taking data out of the stored tables for good: erased players and retracted documents.

What was removed is listed in the store, and later loads leave it out. The list is
written first and the tables after it, so a run that stopped half-way is finished by
running it again. Tables are rewritten as new segments; the files of the old ones
stay until their owner deletes them (``TableStore.superseded`` lists them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.exprs import match_number
from matchlake.operators.joins import counted_side, small_side
from matchlake.operators.merge import row_changes
from matchlake.plans import documents, loads
from matchlake.schemas import MATCHES, REJECTS_SCHEMA, TABLES
from matchlake.sources.store import TableStore

ERASE_RESULT = "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint"
RETRACT_RESULT = ("table_name string, rows_before bigint, removed bigint, added bigint, changed bigint, "
                  "rows_after bigint")


def _extend_list(store: TableStore, table: tuple[str, str], ids: DataFrame) -> None:
    key = ids.columns[0]
    new = ids.filter(F.col(key).isNotNull()).distinct()
    store.append(table[0], loads.without(new, loads.left_out(store, table), key))


def erase_players(store: TableStore, puuids: DataFrame) -> DataFrame:
    """Removes players, their facts and their item rows; matches stay, and so do quarantined documents.

    Unknown ids change nothing. Returns the rows of each table before, erased and left.
    """
    ids = puuids.select("puuid")
    _extend_list(store, loads.ERASED, ids)
    gone, few = counted_side(store.read(*loads.ERASED), row_bytes=128)
    facts = store.read("match_participants")
    # Item rows name their player only through the fact, so they go before it. A participant id begins with
    # the puuid: only rows that begin like an erased one are looked up, and the others stay where they are.
    items, alike = store.read("participant_items"), []
    for length in [r[0] for r in store.read(*loads.ERASED).select(F.length("puuid")).distinct().collect()]:
        same = F.substring("participantid", 1, length) == gone["puuid"]
        alike.append(items.join(gone, same, "left_semi"))
        items = items.join(gone, same, "left_anti")
    erased_facts = facts.join(gone, "puuid", "left_semi").select("participantid")
    for rows in alike:
        items = items.unionByName(rows.join(erased_facts, "participantid", "left_anti"))
    kept = {
        "participant_items": items,
        "match_participants": facts.join(gone, "puuid", "left_anti"),
        "players": store.read("players").join(gone, "puuid", "left_anti"),
    }
    rows = {"matches": (store.count("matches"), 0)}
    for name, left in kept.items():
        before = store.count(name)
        erased = before - left.count()
        if erased:
            store.replace(name, left, arranged=few and name != "players")
        rows[name] = (before, erased)
    return store.spark.createDataFrame(
        [(n, rows[n][0], rows[n][1], rows[n][0] - rows[n][1]) for n in loads.MATCH_TABLES if n in rows], ERASE_RESULT)


def retract_documents(store: TableStore, match_docs: DataFrame, player_state: DataFrame,
                      start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Takes back the documents that landed from ``start`` up to ``end``, as if they never had.

    Matches of these documents are built again from their other copies. Players whose
    names came from one get those of their last remaining document over those of
    ``player_state``, or go if neither has them. Everything else stays untouched.
    Returns per table the keys removed, added and changed.
    """
    batch = match_docs.filter(F.col("landed_at").between(F.lit(start), F.lit(end)) & (F.col("landed_at") < F.lit(end)))
    _extend_list(store, loads.RETRACTED, batch.select("doc_seq"))
    seqs = small_side(store.read(*loads.RETRACTED))
    matchids = documents.document_ids(batch).select("matchid").distinct().checkpoint()
    erased = loads.left_out(store, loads.ERASED)
    valid = documents.valid_docs(documents.parse_match_docs(match_docs.join(seqs, "doc_seq", "left_anti")))
    winners = documents.winning_docs(valid.join(small_side(matchids), "matchid", "left_semi")).checkpoint()

    players = store.read("players")
    renamed = players.join(seqs, players["_name_seq.doc_seq"] == seqs["doc_seq"], "left_semi").checkpoint()
    names = loads.merge_players(
        loads.stored_players(player_state.join(renamed, "puuid", "left_semi")),
        loads.without(documents.player_occurrences(valid), erased, "puuid").join(small_side(renamed.select("puuid")), "puuid", "left_semi"))
    named = ["gamename", "tagline", "_name_seq"]
    # Rows of other match numbers stay where they are; only the rest is looked at closely.
    numbers, few = counted_side(matchids.select(match_number("matchid").alias("number")).distinct().checkpoint())

    def split(name: str, column: str) -> tuple[DataFrame, DataFrame]:
        rows, same = store.read(name), match_number(column) == numbers["number"]
        return rows.join(numbers, same, "left_anti"), rows.join(numbers, same, "left_semi").checkpoint()

    stored = {"matches": split("matches", "matchid"), "match_participants": split("match_participants", "matchid"),
              "participant_items": split("participant_items", "participantid")}
    matches, facts, items = (near for _, near in stored.values())
    old_facts = facts.join(matchids, "matchid", "left_semi")
    owned = loads.without(documents.owned_item_rows(winners), erased, "puuid")
    # For each table, its rows that the batch had a part in, and what takes their place.
    parts = {
        "matches": (matches.join(matchids, "matchid", "left_semi"),
                    winners.select(*MATCHES.column_names, F.col("doc_seq").alias("_source_seq"))),
        "participant_items": (items.join(old_facts.select("participantid"), "participantid", "left_semi"),
                              owned.select("participantid", "itemid", "item_slot")),
        "match_participants": (old_facts, loads.without(documents.participant_facts(winners), erased, "puuid")),
        "players": (renamed, renamed.drop(*named).join(names.select("puuid", *named), "puuid")),
    }
    rows = {}
    for name, (old, new) in parts.items():
        key = list(TABLES[name].key)
        before, new = store.count(name), new.checkpoint()
        change = row_changes(loads.public_columns(old), loads.public_columns(new), key)
        rows[name] = (before, change["removed"], change["added"], change["changed"])
        if any(change.values()) or name in ("matches", "players"):
            far, near = stored.get(name, (None, players))
            rest = near.join(old.select(*key), key, "left_anti").unionByName(new, allowMissingColumns=True)
            store.replace(name, rest if far is None else far.unionByName(rest, allowMissingColumns=True),
                          arranged=few and far is not None)
    rejects = store.read("rejects", REJECTS_SCHEMA)
    left = rejects.join(seqs, "doc_seq", "left_anti")
    before, after = rejects.count(), left.count()
    if after < before:
        store.replace("rejects", left)
    rows["rejects"] = (before, before - after, 0, 0)
    return store.spark.createDataFrame(
        [(n, b, gone, new, other, b - gone + new) for n in loads.MATCH_TABLES for b, gone, new, other in [rows[n]]],
        RETRACT_RESULT)
