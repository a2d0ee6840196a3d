"""Lazily built views over one folder of landed inputs.

A ``Landing`` hands each job the DataFrames it needs, built once per job: the
parsed documents, the winning document per match, facts, item rows and the
current catalogs. Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import catalogs, documents
from matchlake.session import prepare_session
from matchlake.sources.landed import read_input, spread


class Landing:
    def __init__(self, spark: SparkSession, root: str):
        prepare_session(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    @cached_property
    def parsed(self) -> DataFrame:
        return documents.parse_match_docs(spread(self.table("match_docs")))

    @cached_property
    def valid(self) -> DataFrame:
        return documents.valid_docs(self.parsed)

    def keep_parsed(self) -> None:
        """Stores the valid documents' declared fields, for jobs that use them more than once."""
        self.valid = self.valid.checkpoint()

    @cached_property
    def winners(self) -> DataFrame:
        return documents.winning_docs(self.valid)

    @cached_property
    def matches(self) -> DataFrame:
        return documents.match_rows(self.winners)

    @cached_property
    def facts(self) -> DataFrame:
        return documents.participant_facts(self.winners)

    @cached_property
    def fact_keys(self) -> DataFrame:
        return documents.fact_keys(self.valid)

    @cached_property
    def fact_rows(self) -> DataFrame:
        return documents.fact_rows(self.winners)

    @cached_property
    def item_rows(self) -> DataFrame:
        return documents.participant_item_rows(self.winners)

    @cached_property
    def rejects(self) -> DataFrame:
        return documents.invalid_match_documents(self.parsed)

    @cached_property
    def current_version(self) -> DataFrame:
        return catalogs.current_catalog_version(self.table("version_lists"))

    @cached_property
    def champions(self) -> DataFrame:
        return catalogs.catalog_champions(self.table("champion_catalog"), self.current_version)

    @cached_property
    def items(self) -> DataFrame:
        return catalogs.catalog_items(self.table("item_catalog"), self.current_version)

    @cached_property
    def queues(self) -> DataFrame:
        return catalogs.catalog_queues(self.table("queue_catalog"))

    @cached_property
    def tags(self) -> DataFrame:
        return catalogs.catalog_tags(self.table("champion_catalog"), self.table("item_catalog"),
                                     self.table("version_lists"))
