"""Streaming churn scoring for incoming user records."""

from pyspark.sql import DataFrame

from keepwatch.functions.times import utc_date
from keepwatch.ml.models import Predictor
from keepwatch.ml.scoring import with_churn_answer
from keepwatch.runtime import materialize
from keepwatch.sources.store import Store
from keepwatch.streaming.deliveries import DeduplicatedUpdateTable
from keepwatch.streaming.job import StreamJob


class ChurnScoringJob(StreamJob):
    """Score each update once with the saved ``model``. Nulls are imputed, so invalid records are scored too."""

    name = "churn_scores"
    reads_beside = ("subscribers",)

    def __init__(self, store: Store, model: str):
        super().__init__(store)
        self._classifier = Predictor.load(store, model)
        self._scores = DeduplicatedUpdateTable(
            store,
            f"{self.name}/scores",
            "update_id bigint, user_id bigint, probabilidad_churn double, prediccion_churn string, received_day date",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scores = with_churn_answer(batch_df, self._classifier).select(
            "update_id",
            "user_id",
            "churn.probabilidad_churn",
            "churn.prediccion_churn",
            utc_date("received_at").alias("received_day"),
        )
        self._scores.append(batch_id, materialize(scores))

    def result(self) -> DataFrame:
        return self._scores.read().drop("received_day")
