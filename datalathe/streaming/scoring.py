"""Score a stream with an anomaly model that is either static or updated after every micro-batch."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from datalathe.operators.anomalies import AnomalyModel
from datalathe.runtime import cached
from datalathe.streaming.ledger import DeduplicatedTable, start


@dataclass(frozen=True)
class ScoringStream:
    """Scores the raw vectors in the ``features`` column of ``stream`` and writes the results to ``<folder>/scored``.

    ``key`` is the unique key column and ``time`` is the event-time column. Restarting with the same ``folder`` resumes
    from the checkpoint.
    """

    stream: DataFrame
    key: str
    time: str
    model_path: str
    folder: str
    threshold: float

    def serve(self, interval: str | None = None) -> StreamingQuery:
        """Score every valid row with the latest saved model."""
        spark = self.stream.sparkSession
        model = AnomalyModel.load(spark, self.model_path)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(self._score(batch_df, model).drop("vector")) as scored_df:
                self._ledger.record(scored_df)

        return start(self.stream, process_batch, f"{self.folder}/progress", interval)

    def serve_and_refresh(self, interval: str | None = None) -> StreamingQuery:
        """Score batch n with model version n, update the model on that batch, and save version n + 1 under ``folder``.

        The model at ``model_path`` is version 0 and is never modified. The update reads the batch back from the
        deduplicated table, so duplicate rows count once and replaying a batch produces the same model version.
        """
        spark = self.stream.sparkSession
        initial_model = replace(AnomalyModel.load(spark, self.model_path), version=0)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            model = (
                self.refreshed_model(version=batch_id) if batch_id else initial_model
            )
            with cached(self._score(batch_df, model)) as scored_df:
                stored_df = self._ledger.during(
                    spark, scored_df.schema, self._ledger.record(scored_df)
                )
                new_rows_df = stored_df.filter(col("model_version") == batch_id)
                model.absorb(new_rows_df).save(spark, f"{self.folder}/refreshed")

        return start(self.stream, process_batch, f"{self.folder}/progress", interval)

    def refreshed_model(self, version: int | None = None) -> AnomalyModel:
        """Load a model version saved by :meth:`serve_and_refresh`, defaulting to the latest."""
        return AnomalyModel.load(
            self.stream.sparkSession, f"{self.folder}/refreshed", version
        )

    def scored(self) -> DataFrame:
        """Return all rows scored so far: key, time, ``cluster_id``, ``score``, ``is_anomaly`` and ``model_version``."""
        columns = [
            "0 AS cluster_id",
            "0d AS score",
            "true AS is_anomaly",
            "0 AS model_version",
        ]
        return self._ledger.read(
            self.stream.sparkSession,
            self.stream.selectExpr(self.key, self.time, *columns).schema,
        )

    @property
    def _ledger(self) -> DeduplicatedTable:
        return DeduplicatedTable(f"{self.folder}/scored", self.key, self.time)

    def _score(self, batch_df: DataFrame, model: AnomalyModel) -> DataFrame:
        parsed_df = model.layout.parse(
            batch_df.select(self.key, self.time, "features").distinct(), "features"
        )
        scored_df = model.score(parsed_df, self.threshold).withColumn(
            "model_version", lit(model.version)
        )
        return scored_df.select(
            self.key,
            self.time,
            "cluster_id",
            "score",
            "is_anomaly",
            "model_version",
            "vector",
        )
