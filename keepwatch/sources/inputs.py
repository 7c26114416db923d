"""Access to the input tables and the base DataFrames that most jobs start from."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from keepwatch import files
from keepwatch.errors import SourceNotFoundError
from keepwatch.functions.risk import RiskThresholds
from keepwatch.operators import features
from keepwatch.operators.enrichment import (
    Lookups,
    genre_lookup,
    plan_lookup,
    region_lookup,
)
from keepwatch.operators.screening import (
    require_columns,
    filter_valid_records,
    valid_subscribers,
)
from keepwatch.runtime import run_concurrently, materialize
from keepwatch.schema import INPUT_TYPES
from keepwatch.sources.rules import BusinessRules, fetch_rules, iter_valid_rules


class Inputs:
    """Reader for the Parquet tables at ``<data_dir>/<name>.parquet``, each a file or a directory.

    ``rules_source`` is a file path or HTTP URL for the business rules, tried before the stored rule
    documents. ``tables`` overrides stored tables with DataFrames, such as lookups read over JDBC or
    subscribers parsed from CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules_source: str | None = None,
        **tables: DataFrame,
    ):
        if unknown := sorted(set(tables) - set(INPUT_TYPES)):
            raise ValueError(f"Unknown input tables: {', '.join(unknown)}")
        self.spark = spark
        self._data_dir = data_dir
        self._rules_source = rules_source
        self._given = tables

    def path(self, name: str) -> str:
        """Return the path of an input table. Raises ``SourceNotFoundError`` if it does not exist."""
        path = files.join(self._data_dir, f"{name}.parquet")
        if not files.exists(self.spark, path):
            raise SourceNotFoundError(f"The input table {name} was not found at {path}")
        return path

    def table(self, name: str) -> DataFrame:
        """Return a raw input table after checking that it exists and has its required columns."""
        df = (
            self._given[name]
            if name in self._given
            else self.spark.read.parquet(self.path(name))
        )
        require_columns(df, INPUT_TYPES[name], name)
        return df

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(
            self.spark, self._data_dir, self._rules_source, **(self._given | tables)
        )

    def fingerprint(self, name: str) -> str | None:
        """Return a fingerprint of the table's files for change detection, or None if the table is overridden."""
        return (
            None
            if name in self._given
            else files.fingerprint(self.spark, self.path(name))
        )

    @cached_property
    def rules(self) -> BusinessRules:
        """The active business rules, loaded from the first source with a valid document."""
        fetched_rules = (
            fetch_rules(self.spark, str(self._rules_source))
            if self._rules_source
            else None
        )
        return fetched_rules or next(iter_valid_rules(self.table("rule_documents")))

    @property
    def thresholds(self) -> RiskThresholds:
        """The active risk thresholds."""
        return self.rules.thresholds

    @cached_property
    def lookups(self) -> Lookups:
        """The plan, region and genre lookups, before validation."""
        readers = [
            partial(self.table, "subscription_plans"),
            partial(self.table, "country_regions"),
        ]
        plans, regions, offers = run_concurrently(
            self.spark, [*readers, lambda: self.rules.offer_table(self.spark)]
        )
        return Lookups(plan_lookup(plans), region_lookup(regions), genre_lookup(offers))

    def valid_subscribers(self) -> DataFrame:
        """Return the valid subscribers, for jobs that read them only once."""
        return valid_subscribers(self.table("subscribers"))

    def stored_subscribers(self, *columns: str) -> DataFrame:
        """Materialize the valid subscribers for repeated reads, optionally selecting only ``columns``."""
        return materialize(
            filter_valid_records(self.table("subscribers")).select(*(columns or ["*"]))
        )

    def rankable_subscribers(self, *columns: str) -> DataFrame:
        """Return ``stored_subscribers`` with the given columns plus the engagement score's input columns."""
        return self.stored_subscribers(
            *dict.fromkeys([*columns, *features.ENGAGEMENT_RANKS])
        )

    def unranked_users(self) -> DataFrame:
        """Build the clean users in a single pass, without engagement and genre scores."""
        return features.unranked_users(
            self.valid_subscribers(), self.lookups, self.thresholds
        )

    def clean_users(
        self, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Enrich the valid subscribers, optionally filtered by ``filter_fn``, with lookup and derived columns."""
        valid_df, lookups = run_concurrently(
            self.spark, [self.stored_subscribers, lambda: self.lookups]
        )
        return features.clean_users(
            valid_df,
            lookups,
            self.thresholds,
            filter_fn(valid_df) if filter_fn else None,
        )

    def stored_clean_users(self) -> DataFrame:
        """Materialize the clean users for repeated reads."""
        return materialize(self.clean_users())
