"""Jobs that incrementally apply corrections and newly closed months to stored tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when, year

from ebbline import schemas
from ebbline.functions.classes import status
from ebbline.functions.months import month_diff
from ebbline.operators import restatements as restated
from ebbline.operators.book import TTM
from ebbline.operators.restatements import MONTH_KEY
from ebbline.operators.revenue import monthly_revenue
from ebbline.plans.outputs import Outputs
from ebbline.session import estimate_partitions
from ebbline.sources.increments import KeyedTable
from ebbline.sources.versions import Version
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

MONTHLY_SCHEMA = schemas.table(
    customer=schemas.STRING,
    date=schemas.DATE,
    revenue=schemas.MONEY_SUM,
    is_active=schemas.BOOLEAN,
    received_at=schemas.TIMESTAMP,
    restatement_id=schemas.LONG,
)
CUSTOMER_METRICS = "customers"
MONTHS = "months"


def monthly_table(outputs: Outputs) -> KeyedTable:
    """Return the table of revenue per customer and month, with each row's latest restatement."""
    return KeyedTable(
        outputs.monthly, "revenue", MONTHLY_SCHEMA, MONTH_KEY, sorted_by="date"
    )


def initialize_monthly_table(detail: DataFrame, outputs: Outputs) -> Version:
    """Rebuild the monthly table from revenue ``detail``.

    Each customer-year is colocated in one file, so later sums by customer benefit from partial
    aggregation before the shuffle. Files are small enough to aggregate and sort in memory.
    """
    detail_by_year = detail.withColumn("year", year("date"))
    detail_by_year = detail_by_year.repartition(
        estimate_partitions(detail), "customer", "year"
    )
    with outputs.monthly.publishing() as version:
        monthly_table(outputs).replace(
            version, monthly_revenue(detail_by_year, ["year"]).drop("year")
        )
        version.notes["started_in"] = version.number
    return version


def merge_restatements(restatements: DataFrame, outputs: Outputs) -> Version:
    """Atomically apply updates, inserts and deletes, writing only the changed rows."""
    table = monthly_table(outputs)
    current = outputs.monthly.current()
    with outputs.monthly.publishing(started_in=current.notes["started_in"]) as version:
        table.upsert(
            version,
            restated.filter_newer_restatements(table.read(current), restatements),
        )
    return version


def publish_customer_metrics(
    outputs: Outputs, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Version:
    """Refresh the customer metrics from the monthly table, adding each ``previous_status``.

    The metrics record the table version they were computed from, and only later changes are
    processed. If nothing has changed, the published version is returned as is.
    """
    table = monthly_table(outputs)
    previous = outputs.figures.latest()
    source = outputs.monthly.current()
    baseline = None
    if previous and previous.notes["reflects"] >= source.notes["started_in"]:
        baseline = outputs.monthly.numbered(previous.notes["reflects"])
        same_thresholds = previous.notes["thresholds"] == repr(thresholds)
        if same_thresholds and table.changes_since(baseline).isEmpty():
            return previous

    with outputs.figures.publishing(
        reflects=source.number, thresholds=repr(thresholds)
    ) as version:
        if baseline:
            metrics = _refresh_incrementally(
                previous, table.read(baseline), table.changes_since(baseline), version
            )
        else:
            metrics = _compute(table.read(source), version)
        version.write(
            CUSTOMER_METRICS,
            _with_statuses(metrics, _read_ttm_window(version), previous, thresholds),
        )
    return version


def read_customer_metrics(version: Version) -> DataFrame:
    """Read the published metrics, without the internal columns used for incremental refresh."""
    return version.read(CUSTOMER_METRICS).select(
        "customer",
        "lifetime_revenue",
        "ttm_revenue_last",
        "active_months",
        "last_purchase_month",
        "status",
        "previous_status",
    )


def _compute(monthly: DataFrame, version: Version) -> DataFrame:
    _write_months(version, restated.count_rows_per_month(monthly))
    return restated.compute_customer_metrics(monthly, _read_ttm_window(version))


def _refresh_incrementally(
    previous: Version, monthly: DataFrame, changes: DataFrame, version: Version
) -> DataFrame:
    """Recompute metrics for restated customers and only shift the TTM window for the rest."""
    replaced_rows, updated_histories = restated.get_restated_histories(monthly, changes)
    _write_months(
        version,
        restated.update_month_counts(previous.read(MONTHS), replaced_rows, changes),
    )
    changed_keys = changes.select(col("customer").alias("restated")).distinct()
    recomputed = restated.compute_customer_metrics(
        updated_histories, _read_ttm_window(version)
    )
    recomputed = recomputed.join(
        changed_keys, col("customer").eqNullSafe(changed_keys.restated), "left_semi"
    )
    unchanged = previous.read(CUSTOMER_METRICS).join(
        changes.select("customer").distinct(), "customer", "left_anti"
    )
    shifted = restated.shift_metrics_window(
        unchanged, monthly, _read_ttm_window(previous), _read_ttm_window(version)
    )
    return recomputed.union(shifted.select(*recomputed.columns))


def _write_months(version: Version, month_counts: DataFrame) -> None:
    version.write(MONTHS, month_counts)
    latest_months = version.read(MONTHS).orderBy(desc("date")).take(TTM)
    version.notes["ttm_window"] = [row.date.isoformat() for row in latest_months]


def _read_ttm_window(version: Version) -> list[datetime.date]:
    return [datetime.date.fromisoformat(month) for month in version.notes["ttm_window"]]


def _with_statuses(
    metrics: DataFrame,
    ttm_window: list[datetime.date],
    previous: Version | None,
    thresholds: Thresholds,
) -> DataFrame:
    data_end = lit(max(ttm_window, default=None)).cast("date")
    current = metrics.withColumns(
        {
            "ttm_revenue_last": when(
                lit(len(ttm_window) == TTM), col("window_revenue")
            ),
            "status": status(month_diff("last_purchase_month", data_end), thresholds),
        }
    )
    if previous is None:
        return current.withColumn("previous_status", lit(None).cast("string"))
    previous_statuses = previous.read(CUSTOMER_METRICS).select(
        "customer", col("status").alias("previous_status")
    )
    return current.join(previous_statuses, "customer", "left")
