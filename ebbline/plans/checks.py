"""Data quality jobs that surface potential and existing silent errors in loading and mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from ebbline.functions.names import normalize_name
from ebbline.operators import sheet_checks
from ebbline.operators.false_churn import false_churn, proposed_merges
from ebbline.operators.joins import lookup_join
from ebbline.operators.mapping import audit_master
from ebbline.operators.sheets import (
    classify_rows,
    detect_sheet_layouts,
    find_workbook_errors,
)
from ebbline.plans.outputs import Outputs
from ebbline.session import ensure_min_partitions, run_concurrently, materialize
from ebbline.sources.listings import Listing
from ebbline.sources.versions import Version
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

UPLOADS = "uploads"
REPEATED_UPLOADS = "repeated_uploads"
FALSELY_CHURNED = "customers"
PROPOSED_MERGES = "proposed_merges"
# Maps each count column in the upload summary to the findings table it counts.
FINDING_COUNT_COLUMNS = {
    "faults": "faults",
    "unparsed_cells": "lost_amounts",
    "unreconciled_totals": "unreconciled_totals",
    "missing_months": "missing_months",
    "doubled_months": "doubled_months",
}


def find_duplicate_uploads(listing: Listing) -> DataFrame:
    """Find duplicate files in a folder, reading only those whose size matches another file's."""
    duplicate_sizes = (
        listing.files.groupBy("size").count().filter("count > 1").select("size")
    )
    candidates = lookup_join(listing.files, duplicate_sizes, ["size"], "left_semi")
    return sheet_checks.repeated_uploads(Listing(listing.folder, candidates).read())


def publish_checks(
    rows: DataFrame,
    outputs: Outputs,
    master: DataFrame | None = None,
    copies: DataFrame | None = None,
) -> Version:
    """Publish data quality findings for sheet ``rows``, their counts and an ``uploads`` summary.

    ``faults`` cause a workbook to be rejected. ``lost_amounts`` are cells that load as zero, and
    ``unreconciled_totals`` are month columns that don't sum to the sheet's total. ``missing_months``
    have no column and ``doubled_months`` have several. ``repeated_uploads`` holds the duplicate
    files passed as ``copies``, and ``master_issues`` the editing mistakes in ``master``.
    """
    layouts = materialize(detect_sheet_layouts(rows))
    classified = classify_rows(ensure_min_partitions(rows), layouts)
    coverage_issues = sheet_checks.find_month_coverage_issues(layouts)
    if copies is None:
        copies = layouts.select("source", col("source").alias("original_source")).limit(
            0
        )
    findings = {
        "faults": find_workbook_errors(layouts),
        "lost_amounts": sheet_checks.lost_amounts(classified),
        "unreconciled_totals": sheet_checks.reconcile_totals(classified).filter(
            "NOT reconciles"
        ),
        "missing_months": coverage_issues.filter("columns = 0"),
        "doubled_months": coverage_issues.filter("columns > 1"),
        REPEATED_UPLOADS: copies,
    }
    if master is not None:
        customer_rows = classified.filter(col("row_kind") == "customer")
        names = customer_rows.select(
            normalize_name("customer_raw").alias("customer")
        ).distinct()
        findings["master_issues"] = audit_master(master, names)
    with outputs.checks.publishing() as version:
        version.write_all(findings)
        findings_by_column = {
            column: version.read(name) for column, name in FINDING_COUNT_COLUMNS.items()
        }
        summary = sheet_checks.summarize_upload_checks(
            layouts, version.read(REPEATED_UPLOADS), findings_by_column
        )
        version.write(UPLOADS, summary)
        row_counts = run_concurrently(
            outputs.spark, [version.read(name).count for name in findings]
        )
        version.notes.update(zip(findings, row_counts, strict=True))
    return version


def publish_false_churn(
    detail: DataFrame, outputs: Outputs, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Version:
    """Publish the `false_churn` found in revenue ``detail`` and the merges proposed to fix it.

    The version's notes record the number of affected customers and their lifetime revenue.
    """
    with outputs.false_churn.publishing() as version:
        version.write(FALSELY_CHURNED, false_churn(detail, thresholds))
        audit = version.read(FALSELY_CHURNED)
        version.write(PROPOSED_MERGES, proposed_merges(audit))
        revenue = zeroifnull(F.sum("lifetime_revenue")).alias("lifetime_revenue")
        totals = audit.select(count("*").alias("customers"), revenue)
        version.notes.update(totals.first().asDict())
    return version
