"""Scalar column expressions used across jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The game mode whose per-player statistics are not comparable and are masked.
MASKED_MODE = "STRAWBERRY"

# Queue ids that the queue catalog stores under another id.
QUEUE_ALIASES = {710: 700}

# Queue that the catalog feed lacks and is added as a constant row:
# (queue id, name, description).
EXTRA_QUEUE = (1750, "Rings of Wrath", "Arena")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_json(body: str | Column, schema: T.DataType) -> Column:
    """The body read as one JSON value, or null unless nothing but blanks surrounds that value.

    Spark's parser stops after the first complete value and ignores what follows.
    So the body is wrapped as the only element of an array inside an object: text
    after its value breaks the array or adds an element. Standard JSON only: no
    single quotes, no NaN.
    """
    wrapped = F.concat(F.lit('{"values":['), col(body), F.lit('],"complete":true}'))
    shape = T.StructType([T.StructField("values", T.ArrayType(schema)), T.StructField("complete", T.BooleanType())])
    parsed = F.from_json(wrapped, shape, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Through a lambda the parsed value is computed once, however often it is used.
    return F.transform(F.array(parsed), lambda p: F.when(
        p["complete"] & (F.size(p["values"]) == 1), F.get(p["values"], F.lit(0))))[0]


def json_text(value: Column) -> Column:
    """A variant's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is null or zero."""
    n, d = col(num), col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def kda(kills: str | Column, assists: str | Column, deaths: str | Column) -> Column:
    """(kills + assists) / greatest(deaths, 1), on values that may be sums."""
    return ((col(kills) + col(assists)).cast("double")
            / F.greatest(col(deaths), F.lit(1)).cast("double"))


def utc_day(epoch_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant (session time zone is UTC)."""
    return F.to_date(F.timestamp_millis(col(epoch_ms)))


def utc_hour(epoch_ms: str | Column) -> Column:
    return F.date_trunc("hour", F.timestamp_millis(col(epoch_ms)))


def match_number(matchid: str | Column) -> Column:
    """The numeric part after the last '_' of a match id, or null."""
    return F.substring_index(col(matchid), "_", -1).try_cast("bigint")


# Stored match tables are split by match number: ids grow with time, so a batch of
# recent matches touches few buckets, however long the history is.
MATCH_BUCKET_IDS = 250_000_000
PLAYER_BUCKETS = 16


def match_bucket(matchid: str | Column) -> Column:
    """The bucket of a match, also of a participant id, which ends in its match id."""
    return F.floor(match_number(matchid) / MATCH_BUCKET_IDS).cast("int")


def player_bucket(puuid: str | Column) -> Column:
    return F.pmod(F.xxhash64(col(puuid)), F.lit(PLAYER_BUCKETS)).cast("int")


def patch_of(gameversion: str | Column) -> Column:
    """The first two dot-separated parts of a game version: '15.3.647.1000' gives '15.3'."""
    v = col(gameversion)
    return F.when(v.isNotNull(), F.array_join(F.slice(F.split(v, r"\."), 1, 2), "."))


def version_key(version: str | Column) -> Column:
    """Sort key comparing dotted versions numerically part by part."""
    return F.transform(F.split(col(version), r"\."), lambda p: p.try_cast("bigint"))


def queue_key(queueid_text: str | Column) -> Column:
    """A match's queue id text read as the queue catalog's integer id, aliases applied."""
    q = col(queueid_text).try_cast("int")
    out = q
    for src, dst in QUEUE_ALIASES.items():
        out = F.when(q == src, F.lit(dst)).otherwise(out)
    return out
