"""Incremental detection of likely duplicate customer names in the postings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions.names import normalize_name
from ebbline.operators.matching import find_added_duplicates
from ebbline.schemas import DUPLICATE_PAIRS, REVENUE_POSTINGS, STRING, table
from ebbline.sources.increments import AppendOnlyTable
from ebbline.sources.versions import Version
from ebbline.streaming.job import StreamJob


class DuplicatePairs(StreamJob):
    """Matches each new name against all names seen so far and stores each pair once.

    Matching is skipped for batches with no new names.
    """

    feed_schema = REVENUE_POSTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.names = AppendOnlyTable(self.versions, "names", table(customer=STRING))
        self.pairs = AppendOnlyTable(self.versions, "pairs", DUPLICATE_PAIRS)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        # count() pre-aggregates frequent names in each task; dropDuplicates would shuffle every row.
        names_df = stream_df.select(normalize_name("customer_raw").alias("customer"))
        return names_df.filter(col("customer") != "").groupBy("customer").count()

    def publish(self, batch_df: DataFrame, version: Version) -> None:
        existing_df = self.names.read()
        self.names.append(version, batch_df.join(existing_df, "customer", "left_anti"))
        added_df = version.read(self.names.name)
        pairs_df = (
            self.result().limit(0)
            if added_df.isEmpty()
            else find_added_duplicates(added_df, existing_df)
        )
        self.pairs.append(version, pairs_df)

    def result(self) -> DataFrame:
        return self.pairs.read()
