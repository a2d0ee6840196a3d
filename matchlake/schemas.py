"""Schemas of the landed inputs and of the nine warehouse tables.

Inputs are schema-on-read JSON, so every JSON field the jobs use is declared
here with its type; undeclared keys are never materialised, which keeps the
parsed rows narrow. A JSON value of another type than declared reads as null.
``from_json`` would turn any value into text, so text is declared as a variant
and kept only where the value is a JSON string.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()

ITEM_SLOTS = 7

PARTICIPANT_FIELDS = [
    ("puuid", S), ("riotIdGameName", S), ("riotIdTagline", S), ("championId", I),
    ("teamPosition", S), ("goldEarned", I), ("totalDamageDealtToChampions", I),
    ("totalHeal", I), ("kills", I), ("deaths", I), ("assists", I), ("visionScore", I),
    ("win", B), ("teamId", I),
] + [(f"item{j}", I) for j in range(ITEM_SLOTS)]

# The keys of a match's info object that the jobs read.
INFO_FIELDS = [
    ("gameId", L), ("platformId", S), ("gameCreation", L), ("gameDuration", D),
    ("queueId", L), ("gameVersion", S), ("gameMode", S),
]


def _read_fields(fields: list[tuple[str, T.DataType]]) -> list[T.StructField]:
    return [T.StructField(n, T.VariantType() if t == S else t) for n, t in fields]


MATCH_DOC_SCHEMA = T.StructType([
    T.StructField("info", T.StructType(
        _read_fields(INFO_FIELDS)
        + [T.StructField("participants", T.ArrayType(T.StructType(_read_fields(PARTICIPANT_FIELDS))))])),
])

CHAMPION_CATALOG_SCHEMA = T.StructType([
    T.StructField("data", T.MapType(S, T.StructType([
        T.StructField("key", S), T.StructField("name", S), T.StructField("title", S),
        T.StructField("tags", T.ArrayType(S))]))),
])

ITEM_CATALOG_SCHEMA = T.StructType([
    T.StructField("data", T.MapType(S, T.StructType([
        T.StructField("name", S),
        T.StructField("gold", T.StructType([T.StructField("total", I)])),
        T.StructField("tags", T.ArrayType(S)),
        T.StructField("depth", I)]))),
])

QUEUE_FEED_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("queueId", I), T.StructField("map", S), T.StructField("description", S)]))

VERSION_LIST_SCHEMA = T.ArrayType(T.VariantType())


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns, merge key, updatable columns and text widths."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    update_cols: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    primary: bool = True

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(n, t, nullable=n not in self.key or not self.primary,
                          metadata={"width": self.widths[n]} if n in self.widths else {})
            for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


PLAYERS = TableSpec(
    "players",
    (("puuid", S), ("gamename", S), ("tagline", S), ("track_history", B), ("last_date_processed", T.DateType())),
    key=("puuid",), update_cols=("gamename", "tagline"),
    widths={"puuid": 78, "gamename": 23, "tagline": 5})

MATCHES = TableSpec(
    "matches",
    (("matchid", S), ("match_time", L), ("duration", D), ("queueid", S), ("gameversion", S)),
    key=("matchid",), update_cols=("match_time", "duration", "queueid", "gameversion"),
    widths={"matchid": 14, "queueid": 32, "gameversion": 30})

CHAMPIONS = TableSpec(
    "champions",
    (("championid", I), ("champion_name", S), ("champion_title", S)),
    key=("championid",), update_cols=("champion_name", "champion_title"),
    widths={"champion_name": 50, "champion_title": 100})

CHAMPION_TAGS = TableSpec(
    "champion_tags", (("championid", I), ("champion_tag", S)),
    key=("championid", "champion_tag"), widths={"champion_tag": 20}, primary=False)

QUEUE_IDS = TableSpec(
    "queue_ids",
    (("queueid", I), ("queue_name", S), ("queue_description", S)),
    key=("queueid",), update_cols=("queue_name", "queue_description"),
    widths={"queue_name": 100, "queue_description": 500})

MATCH_PARTICIPANTS = TableSpec(
    "match_participants",
    (("participantid", S), ("puuid", S), ("matchid", S), ("championid", I), ("queueid", I),
     ("participant_role", S), ("gold_earned", I), ("damage_dealt_to_champions", I),
     ("total_healing", I), ("kills", I), ("deaths", I), ("assists", I), ("vision_score", I),
     ("win", B)),
    key=("participantid",),
    widths={"participantid": 92, "puuid": 78, "matchid": 14, "participant_role": 10})

ITEMS = TableSpec(
    "items",
    (("itemid", I), ("item_name", S), ("gold_cost", I), ("item_depth", I)),
    key=("itemid",), update_cols=("item_name", "gold_cost", "item_depth"),
    widths={"item_name": 150})

ITEM_TAGS = TableSpec(
    "item_tags", (("itemid", I), ("item_tag", S)),
    key=("itemid", "item_tag"), widths={"item_tag": 20}, primary=False)

PARTICIPANT_ITEMS = TableSpec(
    "participant_items", (("participantid", S), ("itemid", I), ("item_slot", I)),
    key=("participantid", "item_slot"), widths={"participantid": 92}, primary=False)

TABLES: dict[str, TableSpec] = {t.name: t for t in (
    PLAYERS, MATCHES, CHAMPIONS, CHAMPION_TAGS, QUEUE_IDS, MATCH_PARTICIPANTS,
    ITEMS, ITEM_TAGS, PARTICIPANT_ITEMS)}

# Stored matches and players also keep which document their values came from, and
# the number of the write that made the row.
REVISION = "_rev"
NAME_SEQ = T.StructType([T.StructField("doc_seq", L), T.StructField("pos", I)])
STORED_SCHEMAS: dict[str, T.StructType] = {n: t.schema for n, t in TABLES.items()} | {
    "matches": T.StructType(MATCHES.schema.fields + [T.StructField("_source_seq", L), T.StructField(REVISION, L)]),
    "players": T.StructType(PLAYERS.schema.fields + [T.StructField("_name_seq", NAME_SEQ), T.StructField(REVISION, L)])}

REJECTS_SCHEMA = T.StructType([
    T.StructField("doc_seq", L), T.StructField("reason", S), T.StructField("body", S)])

# The landed input tables, as read by every job.
INPUT_TABLES = ("match_docs", "match_history", "player_state", "accounts", "seed_accounts",
                "version_lists", "champion_catalog", "item_catalog", "queue_catalog")
