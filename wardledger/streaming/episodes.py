"""Sessionization of the visit stream into episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import utc_day
from wardledger.model import ENCOUNTERS, PATIENTS
from wardledger.storage.table import ProgressMarker
from wardledger.storage.warehouse import Warehouse
from wardledger.streaming.job import (
    ExtractStreams,
    StreamJob,
    deduplicate_across_batches,
)


class CareEpisodes(StreamJob):
    """Groups each patient's visits into episodes with at most `gap_days` between consecutive visits.

    Visits may arrive out of order; a late-arriving visit merges any episodes that it connects.
    """

    name = "care_episodes"

    def __init__(self, warehouse: Warehouse, gap_days: int = 30) -> None:
        super().__init__(warehouse)
        self.gap_days = gap_days
        episode_schema = "hospital_source string, patient_id string, first_day date, last_day date, visit_count bigint"
        visit_schema = (
            "hospital_source string, patient_id string, encounter_id string, day date"
        )
        self.episodes = self.table_by_id(self.name, episode_schema, PATIENTS.id)
        self.visits = self.table_by_id(
            f"{self.name}_visits", visit_schema, ENCOUNTERS.id
        )

    def watch(self, folder: str, **options: str) -> DataFrame:
        encounters_df = ExtractStreams(self.spark, folder, **options).rows(ENCOUNTERS)
        visits_df = encounters_df.select(
            *PATIENTS.key, ENCOUNTERS.id, utc_day("encounter_date").alias("day")
        )
        return visits_df.where(all_not_null(*visits_df.columns))

    def apply(self, batch_df: DataFrame, mark: ProgressMarker) -> None:
        with deduplicate_across_batches(self.visits, batch_df, mark) as new_visits_df:
            single_day_episodes_df = (
                new_visits_df.groupBy(*PATIENTS.key, F.col("day").alias("first_day"))
                .agg(F.count("*").alias("visit_count"))
                .withColumn("last_day", F.col("first_day"))
            )
            self.episodes.merge(single_day_episodes_df, self._join_close_episodes, mark)

    def result(self) -> DataFrame:
        return self.episodes.read()

    def _join_close_episodes(self, episodes_df: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are within `gap_days`. A patient has at most two input rows per calendar day."""
        patient_window = Window.partitionBy(*PATIENTS.key).orderBy(
            "first_day", "last_day"
        )
        max_previous_end = F.max("last_day").over(
            patient_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            episodes_df.withColumn(
                "after_gap", F.datediff("first_day", max_previous_end) > self.gap_days
            )
            .withColumn("episode", F.count_if(F.col("after_gap")).over(patient_window))
            .groupBy(*PATIENTS.key, "episode")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                F.sum("visit_count").alias("visit_count"),
            )
            .drop("episode")
        )
