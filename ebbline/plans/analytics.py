"""The job that publishes the seven analytics tables, and the reader that reports use for them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from ebbline.functions.labels import range_label
from ebbline.functions.months import month_diff
from ebbline.operators.book import RevenueLedger
from ebbline.operators.comparison import compare_summaries
from ebbline.operators.concentration import (
    rolling_concentration,
    rank_top_customers_by_window,
)
from ebbline.operators.revenue import monthly_revenue
from ebbline.operators.summary import (
    TOP_LISTS,
    classify,
    customer_summary,
    top_customers,
)
from ebbline.plans.outputs import Outputs
from ebbline.session import run_concurrently, materialize
from ebbline.sources.versions import Version, VersionStore
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

METADATA = "metadata"
SUMMARY = "customer_summary"
MATRIX = "monthly_matrix"
CONCENTRATION = "rolling_concentration"
DIFFERENCES = "differences"

# Called with the name of the step that just completed. May raise to abort the job at that point.
ProgressCallback = Callable[[str], None]


def silent(step: str) -> None:
    """No-op `ProgressCallback`."""


def metadata(ledger: RevenueLedger) -> DataFrame:
    """Return the ledger's first and last month as (property, value) string rows."""
    properties = create_map(
        lit("data_start_date"), "data_start", lit("data_end_date"), "data_end"
    ).cast("map<string, string>")
    return ledger.calendar.select(
        *ledger.by, explode(properties).alias("property", "value")
    )


def build_top_lists(summary: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Build the three top-customer tables, keyed by table name."""
    return {
        name: top_customers(summary, metric, by=by)
        for name, metric in TOP_LISTS.items()
    }


def write_analytics(
    version: Version,
    ledger: RevenueLedger,
    thresholds: Thresholds,
    on_progress: ProgressCallback = silent,
    count_warmup: bool = False,
) -> None:
    """Write the seven analytics tables, reusing one customer ranking for summary and concentration."""

    def write_metrics() -> None:
        leaders = materialize(rank_top_customers_by_window(ledger))
        version.write_all(
            {
                METADATA: metadata(ledger),
                SUMMARY: customer_summary(ledger, thresholds, leaders, count_warmup),
                CONCENTRATION: rolling_concentration(ledger, leaders=leaders),
            }
        )
        on_progress(SUMMARY)
        version.write_all(build_top_lists(version.read(SUMMARY), ledger.by))

    def write_matrix() -> None:
        version.write(MATRIX, monthly_revenue(ledger.revenue, ledger.by))

    run_concurrently(version.spark, [write_metrics, write_matrix])


def publish_analytics(
    detail: DataFrame,
    outputs: Outputs,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    on_progress: ProgressCallback = silent,
    count_warmup: bool = False,
) -> Version:
    """Atomically publish all seven analytics tables for the revenue ``detail``.

    The version's notes record the date range and the month, record and customer counts. With
    ``count_warmup``, top-ten persistence also counts the months before the first complete window.
    """
    ledger = RevenueLedger(detail)
    with outputs.analytics.publishing(count_warmup=count_warmup) as version:
        write_analytics(version, ledger, thresholds, on_progress, count_warmup)
        stats = ledger.calendar.select(
            "data_start", "data_end", "month_count", "records"
        ).first()
        note_keys = [
            "data_start_date",
            "data_end_date",
            "months",
            "records",
            "customers",
        ]
        version.notes.update(
            zip(note_keys, [*stats, ledger.stored_histories.count()], strict=True)
        )
    return version


def publish_comparison(before: Outputs, after: Outputs, outputs: Outputs) -> Version:
    """Publish the ``differences`` between the latest customer summaries of two output folders."""
    runs = [folder.analytics.current() for folder in (before, after)]
    with outputs.comparison.publishing(
        before=runs[0].path, after=runs[1].path
    ) as version:
        version.write(
            DIFFERENCES, compare_summaries(*[run.read(SUMMARY) for run in runs])
        )
        version.notes.update(
            version.read(DIFFERENCES).groupBy("change").count().collect()
        )
    return version


class Analytics:
    """Analytics reader for reports and charts, backed by a ``read`` function that loads tables by name."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @classmethod
    def published_in(cls, spark: SparkSession, folder: str) -> Analytics:
        return cls(VersionStore(spark, folder).current().read)

    @cached_property
    def _properties(self) -> dict[str, str | None]:
        return dict(self.read(METADATA).collect())

    def _month(self, property_name: str) -> Column:
        return lit(self._properties[property_name]).cast("date")

    def data_range(self) -> Column:
        """Return the range of months covered as a display label."""
        return range_label(self._month("data_start_date"), self._month("data_end_date"))

    def customers(self, thresholds: Thresholds) -> DataFrame:
        """Return the summary, reclassified on read so threshold changes need no analytics rerun."""
        recency = month_diff("last_purchase_month", self._month("data_end_date"))
        summary = self.read(SUMMARY).withColumn("months_since_last_purchase", recency)
        return classify(summary, thresholds)
