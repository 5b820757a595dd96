"""Streaming ingestion of revenue rows from uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.sheets import (
    flatten_sheets,
    detect_sheet_layouts,
    find_workbook_errors,
)
from ebbline.schemas import VALIDATION_ERRORS, LOADED_REVENUE, WORKBOOK_FILES
from ebbline.session import materialize, temporary_spools
from ebbline.sources.increments import AppendOnlyTable
from ebbline.sources.versions import Version
from ebbline.sources.workbooks import decode_files, repartition_uploads
from ebbline.streaming.job import StreamJob


class WorkbookIngest(StreamJob):
    """Appends rows from valid workbooks to ``revenue`` and validation errors to ``rejected``.

    Trailing empty months are kept, since later uploads may fill them.
    """

    feed_schema = WORKBOOK_FILES
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.revenue = AppendOnlyTable(self.versions, "revenue", LOADED_REVENUE)
        self.rejected = AppendOnlyTable(self.versions, "rejected", VALIDATION_ERRORS)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return repartition_uploads(stream_df)

    def publish(self, batch_df: DataFrame, version: Version) -> None:
        with temporary_spools(self.spark) as spool:
            sheet_rows_df = spool(decode_files(batch_df))
            layouts_df = materialize(detect_sheet_layouts(sheet_rows_df))
            self.revenue.append(version, flatten_sheets(sheet_rows_df, layouts_df))
            self.rejected.append(version, find_workbook_errors(layouts_df))

    def result(self) -> DataFrame:
        return self.revenue.read()
