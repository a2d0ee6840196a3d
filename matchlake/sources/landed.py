"""Reads the landed input tables from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCAN_PARTITIONS_CONF = "matchlake.scanPartitions"


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, e.g. ``match_docs`` or ``player_state``, under ``root``."""
    return spark.read.parquet(input_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Deals scanned rows out to ``matchlake.scanPartitions`` partitions, if that is set.

    For tables stored as a few unsplittable row groups, which would otherwise be
    parsed by as many tasks. It shuffles the whole input, so it is off by default.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
