"""Enrichment of subscriber rows with plan, region and genre offer lookups."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.operators.distributions import text_histogram
from keepwatch.operators.joins import join_null_safe, lookup
from keepwatch.runtime import (
    run_concurrently,
    coalesce_if_small,
    union_all,
    materialize_with_stats,
)

# Default values for lookup columns that are null after the join.
FALLBACKS = {
    "plan_level": 0,
    "region": "Unknown",
    "market_tier": "Unknown",
    "campaign": "Campaña general",
}


@dataclass(frozen=True)
class LookupTable:
    """A lookup table joined to subscribers on ``key``, which has the same column name on both sides."""

    name: str
    key: str
    rows: DataFrame

    def by_key(self) -> DataFrame:
        """Aggregate each key to a row count (``lookup_rows``), conflict flag (``ambiguous``) and one ``entry``."""
        entry = f"struct({', '.join(f'`{name}`' for name in self.rows.columns if name != self.key)})"
        return (
            coalesce_if_small(self.rows)
            .groupBy(self.key)
            .agg(
                F.expr("count(*) AS lookup_rows"),
                F.expr(f"min({entry}) != max({entry}) AS ambiguous"),
                F.expr(f"min({entry}) AS entry"),
            )
        )

    def screened(self) -> "LookupTable":
        """Deduplicate identical rows and drop keys with conflicting rows, leaving one row per key."""
        unambiguous = self.by_key().where("NOT ambiguous").select(self.key, "entry.*")
        return LookupTable(self.name, self.key, materialize_with_stats(unambiguous))

    def ambiguous_rows(self) -> DataFrame:
        """Return the conflicting rows that ``screened`` drops, in a schema shared by all lookups."""
        rows = join_null_safe(
            self.rows, self.by_key().where("ambiguous"), [self.key], "left_semi"
        )
        return rows.selectExpr(
            f"'{self.name}' AS lookup_name",
            f"{self.key} AS key_value",
            "to_json(struct(*)) AS row",
        )


def plan_lookup(plans: DataFrame) -> LookupTable:
    """Build the plan level lookup, keyed by subscription type."""
    return LookupTable(
        "plans", "subscription_type", plans.select("subscription_type", "plan_level")
    )


def region_lookup(regions: DataFrame) -> LookupTable:
    """Build the sales region and market tier lookup, keyed by country."""
    return LookupTable(
        "regions", "country", regions.select("country", "region", "market_tier")
    )


def genre_lookup(offers: DataFrame) -> LookupTable:
    """Build the priority score and campaign lookup, keyed by favourite genre."""
    return LookupTable(
        "genres",
        "favorite_genre",
        offers.select("favorite_genre", "genre_priority_score", "campaign"),
    )


class Lookups(NamedTuple):
    """The three lookup tables used when loading subscribers."""

    plans: LookupTable
    regions: LookupTable
    genres: LookupTable

    def screened(self) -> "Lookups":
        """Return the lookups with unique join keys, so joins cannot fan out subscriber rows."""
        return Lookups(
            *run_concurrently(
                self.plans.rows.sparkSession, [table.screened for table in self]
            )
        )

    def ambiguous_rows(self) -> DataFrame:
        """Return the conflicting rows from all lookups."""
        return union_all(table.ambiguous_rows() for table in self)


def median_genre_score(
    subscribers: DataFrame, lookups: Sequence[LookupTable]
) -> float | None:
    """Compute the exact median of the matched genre scores, weighted by enriched row count."""
    key_counts = subscribers.groupBy(*[table.key for table in lookups]).count()
    scores = _join_lookups(key_counts, lookups).where(
        "genre_priority_score IS NOT NULL"
    )
    # The aggregation buffer holds one counter per distinct score, so it is bounded by the rules document's entry count.
    return scores.agg(F.expr("percentile(genre_priority_score, 0.5, count)")).first()[0]


def _join_lookups(df: DataFrame, lookups: Sequence[LookupTable]) -> DataFrame:
    joined = df
    for table in lookups:
        joined = lookup(joined, table.rows, table.key, null_safe=True, skew_from=df)
    return joined


def enrich(
    subscribers: DataFrame, lookups: Lookups, default_score: float | None
) -> DataFrame:
    """Join the lookup columns and fill remaining nulls with defaults. Duplicate lookup keys produce multiple rows."""
    defaults = FALLBACKS | {"genre_priority_score": default_score}
    filled_cols = {
        name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
    }
    return _join_lookups(subscribers, lookups).withColumns(filled_cols)


def audit_keys(subscribers: DataFrame, lookups: Lookups) -> DataFrame:
    """Report subscriber and lookup row counts and the match status for every join key found on either side."""
    subscriber_keys = text_histogram(subscribers, [table.key for table in lookups])
    lookup_keys = union_all(
        table.by_key().selectExpr(
            f"'{table.key}' AS column_name",
            f"{table.key} AS value",
            "lookup_rows",
            "ambiguous",
        )
        for table in lookups
    )
    when_clauses = " ".join(
        f"WHEN '{table.key}' THEN '{table.name}'" for table in lookups
    )
    return subscriber_keys.join(
        lookup_keys.where("value IS NOT NULL"), ["column_name", "value"], "full"
    ).selectExpr(
        f"CASE column_name {when_clauses} END AS lookup_name",
        "value AS key_value",
        "coalesce(row_count, 0) AS subscriber_rows",
        "coalesce(lookup_rows, 0) AS lookup_rows",
        """CASE WHEN lookup_rows IS NULL THEN 'absent'
                WHEN ambiguous THEN 'ambiguous'
                WHEN lookup_rows > 1 THEN 'repeated'
                WHEN row_count IS NULL THEN 'unused'
                ELSE 'matched' END AS status""",
    )
