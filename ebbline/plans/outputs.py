"""The layout of an output folder: one versioned subfolder for each job."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from ebbline.sources.versions import VersionStore


class Outputs:
    """Version stores for all jobs. ``notes`` are saved as metadata on every published version."""

    def __init__(self, spark: SparkSession, folder: str, **notes: Any):
        self.spark = spark
        self.folder = folder
        self.notes = notes
        self.runs = self.of("runs")
        self.validation = self.of("validation")
        self.checks = self.of("checks")
        self.false_churn = self.of("false_churn")
        self.master = self.of("master")
        self.mapping = self.of("mapping")
        self.revenue = self.of("revenue")
        self.analytics = self.of("analytics")
        self.churn_report = self.of("churn_report")
        self.segment_matrix = self.of("segment_matrix")
        self.charts = self.of("charts")
        self.workbooks = self.of("workbooks")
        self.analytics_workbook = self.of("analytics_workbook")
        self.profile_reports = self.of("profile_reports")
        self.comparison = self.of("comparison")
        self.deliverables = self.of("deliverables")
        self.deliveries = self.of("deliveries")
        self.monthly = self.of("monthly")
        self.figures = self.of("figures")
        self.lapse_risk = self.of("lapse_risk")
        self.forecast = self.of("forecast")
        self.buying_styles = self.of("buying_styles")
        self.match_model = self.of("match_model")

    def of(self, job_name: str) -> VersionStore:
        """Return the version store for a job's subfolder."""
        return VersionStore(self.spark, f"{self.folder}/{job_name}", **self.notes)
