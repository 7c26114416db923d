"""Streaming jobs built on each user's latest record: current state, risk alerts and aggregate totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.functions.numbers import to_decimal_amount
from keepwatch.functions.risk import active_fee, has_churned
from keepwatch.operators import versions
from keepwatch.runtime import run_concurrently, materialize, union_all
from keepwatch.schema import INPUT_TYPES, REJECTED_UPDATE_TYPES, to_ddl
from keepwatch.sources.batched import AppendTable, MergeTable
from keepwatch.sources.store import Store
from keepwatch.streaming.job import StreamJob


def _latest_records_table(
    store: Store, name: str, columns: tuple[str, ...], **derived_types: str
) -> MergeTable:
    """Create a table of each user's latest version, with the given update columns plus those in ``derived_types``."""
    column_types = {
        column: INPUT_TYPES["subscriber_updates"][column] for column in columns
    } | derived_types
    return MergeTable(
        store, name, to_ddl(column_types), ["user_id"], versions.latest_versions
    )


class LatestRecordsJob(StreamJob):
    """Upsert each user's latest valid update. A late-arriving older change never overwrites a newer one."""

    name = "latest_records"

    def __init__(self, store: Store):
        super().__init__(store)
        self._records = _latest_records_table(
            store, self.name, versions.VERSIONED_COLUMNS
        )
        self.quarantine = AppendTable(
            store, f"{self.name}/quarantine", to_ddl(REJECTED_UPDATE_TYPES)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = versions.usable_updates(batch_df).select(*versions.VERSIONED_COLUMNS)
        run_concurrently(
            self.store.spark,
            [
                lambda: self._records.upsert(batch_id, valid_df),
                lambda: self.quarantine.write(
                    batch_id, versions.unusable_updates(batch_df)
                ),
            ],
        )

    def settle(self) -> None:
        self._records.compact()

    def result(self) -> DataFrame:
        return self._records.read()


class RiskAlertsJob(StreamJob):
    """Emit an alert whenever a user who has not churned moves into the high-risk segment.

    Batches must be processed in arrival order; rows within a batch may be in any order.
    """

    name = "risk_alerts"
    needs_order = True
    _STATE = ("user_id", *versions.VERSION)

    def __init__(self, store: Store):
        super().__init__(store)
        self._last_accepted = _latest_records_table(
            store, f"{self.name}/last_accepted", self._STATE, segment="string"
        )
        self._alerts = AppendTable(
            store,
            f"{self.name}/alerts",
            """update_id bigint, user_id bigint, changed_at timestamp,
               previous_update_id bigint, previous_segment string""",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return versions.risk_standings(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        previous_state = self._last_accepted.read_keys(
            updates.select("user_id").distinct(), before=batch_id
        )
        run_concurrently(
            self.store.spark,
            [
                lambda: self._alerts.write(
                    batch_id, versions.risk_alerts(updates, previous_state)
                ),
                lambda: self._last_accepted.upsert(
                    batch_id, updates.select(*self._STATE, "segment")
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class LiveSummary(StreamJob):
    """Maintain per-country KPIs over each user's current record, starting from a snapshot.

    Each batch subtracts its users' previous records from the totals and adds their current ones. Amounts
    are decimals, so floating-point error does not accumulate over the life of the stream.
    """

    name = "live_summary"
    reads_beside = ("subscribers",)
    _FIELDS = (
        "user_id",
        "country",
        "churned",
        "avg_watch_time_minutes",
        "monthly_fee",
        *versions.VERSION,
    )
    _TOTALS = {
        "users": "bigint",
        "churners": "bigint",
        "minutes": "decimal(38, 18)",
        "revenue": "decimal(38, 18)",
    }

    def __init__(self, store: Store):
        super().__init__(store)
        self._users = _latest_records_table(store, f"{self.name}/users", self._FIELDS)
        self._totals = AppendTable(
            store, f"{self.name}/totals", to_ddl({"country": "string"} | self._TOTALS)
        )

    def seed(self, valid_subscribers: DataFrame) -> "LiveSummary":
        """Initialize state from a subscriber snapshot, unless the job is already initialized."""
        if next(self._totals.batch_ids(), None) is None:
            users = self._users.seed(
                versions.as_oldest_versions(valid_subscribers).select(*self._FIELDS)
            )
            self._store_totals(-1, self._shares(users, 1))
        return self

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return versions.usable_updates(stream_df).select(*self._FIELDS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(versions.latest_versions(batch_df))
        previous = self._users.read_keys(updates, before=batch_id)
        current = versions.latest_versions(previous.unionByName(updates))
        contributions = (
            self._totals.read_latest(before=batch_id),
            self._shares(previous, -1),
            self._shares(current, 1),
        )
        run_concurrently(
            self.store.spark,
            [
                lambda: self._store_totals(batch_id, *contributions),
                lambda: self._users.upsert(batch_id, updates),
            ],
        )

    @staticmethod
    def _shares(users: DataFrame, sign: int) -> DataFrame:
        """Return each record's contribution to its country's totals. A ``sign`` of -1 retracts the record."""
        return users.select(
            "country",
            F.lit(sign).alias("users"),
            (has_churned().cast("int") * sign).alias("churners"),
            to_decimal_amount(F.col("avg_watch_time_minutes") * sign).alias("minutes"),
            to_decimal_amount(active_fee() * sign).alias("revenue"),
        )

    def _store_totals(self, batch_id: int, *contributions: DataFrame) -> None:
        sums = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in self._TOTALS.items()
        ]
        self._totals.write(
            batch_id,
            union_all(contributions).groupBy("country").agg(*sums).where("users > 0"),
        )

    def result(self) -> DataFrame:
        return self._totals.read_latest().selectExpr(
            "country",
            "users AS total_users",
            "churners AS churn_users",
            "churners / users AS churn_rate",
            "double(minutes) / users AS avg_watch_time",
            "double(revenue) AS estimated_active_revenue",
        )
