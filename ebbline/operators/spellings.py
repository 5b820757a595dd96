"""Aggregate customer names, grouping by raw name first so each spelling is normalized only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_list, count, sort_array

from ebbline.functions.names import distinctive_name, legal_stem, normalize_name


def spellings(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the normalized ``customer``, ``records`` and ``net_revenue`` per ``customer_raw``."""
    return revenue.groupBy(*by, "customer_raw").agg(
        normalize_name("customer_raw").alias("customer"),
        count("*").alias("records"),
        F.sum("revenue").alias("net_revenue"),
    )


def aggregate_customer_names(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate raw spellings, ``records`` and ``net_revenue`` per normalized ``customer``."""
    variations = array_join(sort_array(collect_list("customer_raw")), ", ")
    return (
        spellings(revenue, by)
        .groupBy(*by, "customer")
        .agg(
            variations.alias("raw_variations"),
            count("*").alias("spellings"),
            F.sum("records").alias("records"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )


def build_match_keys(names: DataFrame) -> DataFrame:
    """Return each ``customer`` with its match keys, ``distinctive_name`` and ``legal_stem``."""
    return names.select(
        "customer",
        distinctive_name("customer").alias("distinctive_name"),
        legal_stem("customer").alias("legal_stem"),
    )
