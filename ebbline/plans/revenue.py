"""Jobs that publish the revenue detail, from sheets or from invoice postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ebbline.operators.mapping import apply_mapping, summarize_mapping_impact
from ebbline.operators.spellings import aggregate_customer_names
from ebbline.operators.transactions import (
    build_detail_from_postings,
    get_invalid_postings,
)
from ebbline.plans.checks import REPEATED_UPLOADS
from ebbline.plans.loading import QUARANTINE, REJECTED, Loaded
from ebbline.plans.outputs import Outputs
from ebbline.session import run_concurrently
from ebbline.sources.details import write_detail
from ebbline.sources.versions import Version


def publish_detail(
    loaded: Loaded,
    outputs: Outputs,
    mapping: DataFrame | None = None,
    duplicate_uploads: DataFrame | None = None,
) -> Version:
    """Publish the loaded revenue rows under their reporting names, without aggregation.

    The version also lists the rejected workbooks and any ``duplicate_uploads``. Its notes hold the
    counts of duplicate uploads, records, and customers before and after mapping.
    """
    metrics = summarize_mapping_impact(
        aggregate_customer_names(loaded.revenue), mapping
    )
    audit_tables = {REJECTED: loaded.faults}
    if duplicate_uploads is not None:
        audit_tables[REPEATED_UPLOADS] = duplicate_uploads
        metrics = metrics.withColumn(
            REPEATED_UPLOADS, duplicate_uploads.select(count("*")).scalar()
        )
    with outputs.revenue.publishing() as version:
        actions = [
            lambda: write_detail(version, apply_mapping(loaded.revenue, mapping)),
            lambda: version.write_all(audit_tables),
            lambda: version.notes.update(metrics.first().asDict()),
        ]
        run_concurrently(outputs.spark, actions)
    return version


def publish_postings_detail(
    postings: DataFrame, outputs: Outputs, mapping: DataFrame | None = None
) -> Version:
    """Publish monthly detail aggregated from ``postings``; quarantine invalid rows with reasons."""
    with outputs.revenue.publishing() as version:
        actions = [
            lambda: write_detail(
                version, build_detail_from_postings(postings, mapping)
            ),
            lambda: version.write(QUARANTINE, get_invalid_postings(postings)),
        ]
        run_concurrently(outputs.spark, actions)
    return version
