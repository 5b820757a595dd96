"""The mapping from names (``customer_normalized``) to reporting names (``customer_master``).

The mapping is maintained manually, so targets are used verbatim and resolved for one hop only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    nullif,
    when,
    zeroifnull,
)

from ebbline.functions.money import sum_if
from ebbline.functions.names import normalize_name
from ebbline.operators.graph import resolve_terminal_targets
from ebbline.operators.joins import bulk_lookup_join, lookup_join
from ebbline.operators.ranking import get_latest_rows
from ebbline.session import materialize

NAME = "customer_normalized"
TARGET = "customer_master"


def is_non_empty(column: str) -> Column:
    """Check that ``column`` is neither null nor an empty string. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def effective_mapping(master: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by name, keeping the highest ``row_order`` among the rows that have a target."""
    valid_rows = master.filter(is_non_empty(NAME) & is_non_empty(TARGET))
    entries = valid_rows.select(*by, NAME, TARGET, "row_order")
    return get_latest_rows(entries, [*by, NAME], ["row_order", TARGET])


def _select_targets(mapping: DataFrame, by: Sequence[str]) -> DataFrame:
    return mapping.select(*by, col(NAME).alias("customer"), TARGET)


def carry_forward_targets(
    names: DataFrame, mapping: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Add each ``customer``'s previous target. Unmapped names map to themselves and get ``is_new``."""
    if mapping is None:
        return names.withColumns({TARGET: col("customer"), "is_new": lit(True)})
    return lookup_join(
        names, _select_targets(mapping, by), [*by, "customer"]
    ).withColumns(
        {TARGET: coalesce(TARGET, "customer"), "is_new": col(TARGET).isNull()}
    )


def apply_mapping(
    df: DataFrame, mapping: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each ``customer`` with its target, if it has one. No rows are added or dropped."""
    if mapping is None:
        return df
    # Most names map to themselves; dropping those entries usually keeps the lookup table small.
    renames = _select_targets(mapping.filter(col(NAME) != col(TARGET)), by)
    mapped = bulk_lookup_join(df, renames, [*by, "customer"])
    return mapped.withColumn("customer", coalesce(TARGET, "customer")).select(
        *df.columns
    )


def summarize_mapping_impact(names: DataFrame, mapping: DataFrame | None) -> DataFrame:
    """Summarize in one row the effect of ``mapping`` on the output of `aggregate_customer_names`."""
    return carry_forward_targets(names, mapping).agg(
        zeroifnull(F.sum("records")).alias("records"),
        count("*").alias("customers_before"),
        count_distinct(TARGET).alias("customers_after"),
        count_if("is_new").alias("new_customers"),
        sum_if(col(TARGET) != col("customer"), "net_revenue").alias("remapped_revenue"),
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each name's latest ``edit_id`` and ``edited_target`` (null if the edit clears it)."""
    latest = get_latest_rows(
        edits.filter(is_non_empty(NAME)), [NAME], ["edited_at", "edit_id"]
    )
    return latest.select(
        NAME, "edit_id", nullif(col(TARGET), lit("")).alias("edited_target")
    )


def _target_after_edit() -> Column:
    return when(col("edit_id").isNull(), col(TARGET)).otherwise(col("edited_target"))


def merge_edits(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert ``edits`` into the mapping, adding each entry's ``change`` type and ``edit_id``.

    Entries whose target is cleared are deleted.
    """
    target = _target_after_edit()
    change_type = (
        when(col(TARGET).isNull(), "inserted")
        .when(col(TARGET) != target, "updated")
        .otherwise("unchanged")
    )
    return (
        mapping.select(NAME, TARGET)
        .join(get_latest_edits(edits), NAME, "full")
        .select(NAME, target.alias(TARGET), change_type.alias("change"), "edit_id")
        .dropna(subset=TARGET)
    )


def apply_edits_to_master(master: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each name's latest edit to all its ``master`` rows, ignoring edits for unknown names."""
    edited = lookup_join(master, get_latest_edits(edits), [NAME])
    return edited.withColumn(TARGET, _target_after_edit()).select(*master.columns)


def diff_mappings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the edit log that turns ``before`` into ``after``, with one edit per changed name."""
    joined = before.select(NAME, col(TARGET).alias("before")).join(after, NAME, "full")
    changed = joined.filter(~col(TARGET).eqNullSafe(col("before")))
    return changed.select(
        NAME, TARGET, lit(0).alias("edit_id"), lit(0).alias("edited_at")
    )


def find_missing_from_master(
    entries: DataFrame, master: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``entries`` whose names are not in ``master``."""
    return entries.join(master.select(*by, NAME).distinct(), [*by, NAME], "left_anti")


def audit_master(master: DataFrame, names: DataFrame) -> DataFrame:
    """Run data quality checks on ``master``, returning one row per mapped name and ``issue``.

    ``names`` lists each ``customer`` that has revenue. The issues are:

    - conflict: the name's rows have different targets.
    - chained: the target is itself mapped to another name.
    - untidy_target: the target is not normalized.
    - unknown_target: the target is neither a mapped name nor in the revenue data.
    - retired: the name no longer occurs in the revenue data.
    """
    entries = (
        master.filter(is_non_empty(NAME) & is_non_empty(TARGET))
        .groupBy(NAME)
        .agg(
            max_by(TARGET, "row_order").alias(TARGET),
            (F.min(TARGET) != F.max(TARGET)).alias("disagrees"),
        )
    )
    active_names = names.select(col("customer").alias(NAME), lit(True).alias("in_use"))
    known_names = materialize(entries.join(active_names, NAME, "full"))
    target_lookup = known_names.select(
        col(NAME).alias(TARGET),
        col(TARGET).alias("onward"),
        lit(True).alias("is_known"),
    )
    checks = {
        "conflict": col("disagrees"),
        "chained": col("onward") != col(TARGET),
        "untidy_target": normalize_name(TARGET) != col(TARGET),
        "unknown_target": col("is_known").isNull(),
        "retired": col("in_use").isNull(),
    }
    issues = array_compact(
        array(*[when(condition, issue) for issue, condition in checks.items()])
    )
    joined = lookup_join(known_names.dropna(subset=TARGET), target_lookup, [TARGET])
    return joined.select(NAME, explode(issues).alias("issue"), TARGET)


def resolve_chains(mapping: DataFrame) -> DataFrame:
    """Resolve each name's ``final_master`` and ``hops``. Cycles set ``loops`` and leave both null."""
    paths = resolve_terminal_targets(
        mapping.select(col(NAME).alias("name"), col(TARGET).alias("target"))
    )
    is_resolved = col("ended")
    return paths.select(
        col("name").alias(NAME),
        when(is_resolved, col("target")).alias("final_master"),
        when(is_resolved, col("hops")).alias("hops"),
        (~is_resolved).alias("loops"),
    )
