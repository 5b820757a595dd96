"""Maintain the latest restated amounts from a stream with late, duplicate and withdrawn rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.restatements import (
    MONTH_KEY,
    exclude_withdrawn,
    get_latest_restatements,
)
from ebbline.schemas import RESTATEMENTS
from ebbline.sources.increments import KeyedTable
from ebbline.sources.versions import Version
from ebbline.streaming.job import StreamJob


class RestatedAmounts(StreamJob):
    """Keeps the latest restatement per customer and month. A withdrawal soft-deletes the key."""

    feed_schema = RESTATEMENTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.amounts = KeyedTable(self.versions, "amounts", RESTATEMENTS, MONTH_KEY)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_restatements(stream_df)

    def publish(self, batch_df: DataFrame, version: Version) -> None:
        self.amounts.upsert(version, batch_df)

    def result(self) -> DataFrame:
        return exclude_withdrawn(self.amounts.read()).select(
            *MONTH_KEY, "revenue", "restatement_id"
        )
