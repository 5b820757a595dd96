"""Per-customer diff of the summaries from two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

COMPARED_COLUMNS = [
    "lifetime_revenue",
    "ttm_revenue_last",
    "status",
    "is_high_value",
    "segment",
]


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the customers that were added, removed or changed in any of `COMPARED_COLUMNS`.

    ``change`` is 'added', 'removed' or 'changed'. Each compared column appears twice, suffixed
    ``_before`` and ``_after``. Amounts are compared exactly.
    """
    runs = {"before": before, "after": after}
    old, new = (
        runs[run].select("customer", struct(*COMPARED_COLUMNS).alias(run))
        for run in runs
    )
    change = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("before") != col("after"), "changed")
    )
    columns = [
        col(run)[name].alias(f"{name}_{run}")
        for name in COMPARED_COLUMNS
        for run in runs
    ]
    joined = old.join(new, "customer", "full").select(
        "customer", change.alias("change"), *columns
    )
    return joined.dropna(subset="change")
