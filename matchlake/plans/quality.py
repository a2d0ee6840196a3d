"""Constraint checks that the warehouse format does not enforce itself.

Parquet has no primary keys, foreign keys or column widths, so each check is a
job that returns the offending rows: repeated or null keys, child keys without
a parent, and text longer than its declared width. Nothing is ever truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.exprs import queue_key
from matchlake.schemas import TABLES


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, occurrences) for null keys and keys that occur more than once."""
    out = None
    for name, df in tables.items():
        key = TABLES[name].key[0]
        counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counts.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
            F.lit(name).alias("table_name"), "key_value", "occurrences")
        out = bad if out is None else out.unionByName(bad)
    return out


def foreign_key_violations(t: dict[str, DataFrame], matches: DataFrame) -> DataFrame:
    """(relationship, child_value, occurrences) for non-null child keys without a parent."""
    facts_q = t["match_participants"].select("matchid").join(
        matches.select("matchid", queue_key("queueid").alias("queueid")), "matchid", "left")
    checks = [
        ("match_participants.puuid", t["match_participants"].select(F.col("puuid").alias("v")), t["players"], "puuid"),
        ("match_participants.matchid", t["match_participants"].select(F.col("matchid").alias("v")), t["matches"], "matchid"),
        ("match_participants.championid", t["match_participants"].select(F.col("championid").alias("v")),
         t["champions"], "championid"),
        ("match_participants.queueid", facts_q.select(F.col("queueid").alias("v")), t["queue_ids"], "queueid"),
        ("participant_items.participantid", t["participant_items"].select(F.col("participantid").alias("v")),
         t["match_participants"], "participantid"),
        ("participant_items.itemid", t["participant_items"].select(F.col("itemid").alias("v")), t["items"], "itemid"),
        ("champion_tags.championid", t["champion_tags"].select(F.col("championid").alias("v")), t["champions"], "championid"),
        ("item_tags.itemid", t["item_tags"].select(F.col("itemid").alias("v")), t["items"], "itemid"),
    ]
    out = None
    for rel, child, parent, key in checks:
        # Counting first leaves one row per value, however often a child repeats it.
        missing = (child.filter(F.col("v").isNotNull())
                   .groupBy("v").agg(F.count(F.lit(1)).alias("occurrences"))
                   .join(parent.select(F.col(key).alias("v")), "v", "left_anti")
                   .select(F.lit(rel).alias("relationship"), F.col("v").cast("string").alias("child_value"), "occurrences"))
        out = missing if out is None else out.unionByName(missing)
    return out


def width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, length, width) for text longer than its width, in characters."""
    out = None
    for name, df in tables.items():
        if not TABLES[name].widths:
            continue
        values = F.array(*[F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"),
                                    F.char_length(column).cast("int").alias("length"), F.lit(width).alias("width"))
                           for column, width in TABLES[name].widths.items()])
        # All columns of a table in one scan; only values that are too long leave the array.
        bad = (df.select(F.inline(F.filter(values, lambda v: v["length"] > v["width"]))).distinct()
               .select(F.lit(name).alias("table_name"), "*"))
        out = bad if out is None else out.unionByName(bad)
    return out


def preview_tables(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """Ten rows of each table, in a total order, as (table_name, row_text JSON)."""
    out = None
    for name, df in tables.items():
        rows = df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n).select(
            F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row_text"))
        out = rows if out is None else out.unionByName(rows)
    return out
