"""Multi-tenant pipeline that treats each workbook as the ledger of a separate business.

This is a single plan keyed by ``source`` rather than a loop over files, so even a very large
workbook is distributed across the cluster.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit

from ebbline.functions.classes import ACTIVE
from ebbline.functions.file_names import decode_file_name, encode_file_name
from ebbline.operators.book import RevenueLedger
from ebbline.operators.joins import lookup_join
from ebbline.operators.mapping import (
    NAME,
    TARGET,
    apply_mapping,
    effective_mapping,
    find_missing_from_master,
)
from ebbline.operators.master import Merge, build_master, extract_mapping
from ebbline.plans.analytics import SUMMARY, write_analytics
from ebbline.plans.deliverables import (
    FILE_INDEX,
    FILES,
    MASTER_WORKBOOK,
    build_result_workbooks,
)
from ebbline.plans.loading import REJECTED, load_sheets
from ebbline.plans.outputs import Outputs
from ebbline.schemas import REVENUE_DETAIL
from ebbline.session import Materializer, materialize, temporary_spools
from ebbline.sources.details import DETAIL_TABLE
from ebbline.sources.listings import Listing
from ebbline.sources.masters import ABSENT_NAMES, MASTER_TABLE
from ebbline.sources.spreadsheets import read_labels
from ebbline.sources.versions import Version
from ebbline.sources.workbook_sink import Sheet, write_workbooks
from ebbline.sources.workbooks import select_columns_by_header, decode_listing
from ebbline.sources.xlsx_reader import MAX_ROWS
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

BY_SOURCE = ["source"]
OWNERS = "owners"
UNREADABLE_MASTERS = "unread_masters"


def publish_per_workbook(
    rows: DataFrame,
    outputs: Outputs,
    merge: Merge = Merge.NOTHING,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Version:
    """Run the full pipeline independently for each workbook in the sheet ``rows``.

    Each owner gets a folder of xlsx files with the results or the rejection reasons. An owner's
    edits to the last delivered master are carried forward, even across runs in which the workbook
    or some of its customer names are rejected or absent. The same results are also published as
    tables with a ``source`` column.
    """
    previous = outputs.deliverables.latest()
    with outputs.deliverables.publishing() as version, temporary_spools(
        outputs.spark
    ) as store:
        loaded = load_sheets(rows, by=BY_SOURCE, store=store)
        previous_mapping = (
            store(_read_owner_mappings(previous, version, store)) if previous else None
        )
        version.write_all(
            {
                OWNERS: rows.select("source").distinct(),
                REJECTED: loaded.faults,
                MASTER_TABLE: build_master(
                    loaded.revenue, previous_mapping, merge, BY_SOURCE
                ),
            }
        )
        master = version.read(MASTER_TABLE)
        if previous_mapping is not None:
            version.write(
                ABSENT_NAMES,
                find_missing_from_master(
                    previous_mapping.drop("row_order"), master, BY_SOURCE
                ),
            )
        mapped = apply_mapping(
            loaded.revenue, extract_mapping(master, BY_SOURCE), BY_SOURCE
        )
        version.write(DETAIL_TABLE, mapped.select("source", *REVENUE_DETAIL.names))
        detail = version.read(DETAIL_TABLE)
        write_analytics(version, RevenueLedger(detail, BY_SOURCE), thresholds)

        workbooks = build_result_workbooks(master, detail, version, BY_SOURCE)
        workbooks[REJECTED] = [
            Sheet("Rejected", version.read(REJECTED), then_by=col("sheet"))
        ]
        workbooks = {
            name: list(map(_with_source_as_path, sheets))
            for name, sheets in workbooks.items()
        }
        files = write_workbooks(
            workbooks, version.path_of(FILES), folder_column="source"
        )
        version.write(
            FILE_INDEX,
            files.select(decode_file_name(files.folder).alias("source"), "*"),
        )
    return version


def delivery_overview(version: Version) -> DataFrame:
    """Return delivery status and key metrics for each workbook of a `publish_per_workbook` run."""
    is_unique_pair = col(NAME) < col("potential_duplicate")
    aggregates_by_table = {
        REJECTED: [lit(True).alias("is_rejected")],
        FILE_INDEX: [count("*").alias("files")],
        MASTER_TABLE: [count_if(is_unique_pair).alias("duplicate_pairs")],
        SUMMARY: [
            count("*").alias("customers"),
            count_if("is_high_value").alias("high_value_customers"),
            count_if(col("status") == ACTIVE).alias("active_customers"),
            F.sum("lifetime_revenue").alias("lifetime_revenue"),
        ],
    }
    overview = version.read(OWNERS)
    for table, aggregates in aggregates_by_table.items():
        owner_metrics = version.read(table).groupBy("source").agg(*aggregates)
        overview = overview.join(owner_metrics, "source", "left")
    return overview.fillna(0).fillna(False)


def _with_source_as_path(sheet: Sheet) -> Sheet:
    return replace(
        sheet, rows=sheet.rows.withColumn("source", encode_file_name(col("source")))
    )


def _read_owner_mappings(
    previous: Version, version: Version, store: Materializer
) -> DataFrame:
    """Read each owner's mapping, including their edits, from the ``previous`` delivery's masters.

    One owner's missing, corrupt or swapped file must not fail the whole run. That owner falls back
    to the mapping as originally delivered, and the file is recorded in the new ``version``.
    """
    master_files = (
        previous.read(FILE_INDEX)
        .filter(col("workbook") == MASTER_WORKBOOK)
        .withColumn("path", concat_ws("/", "folder", "file"))
    )
    folder = previous.path_of(FILES)
    labels = read_labels(Listing(folder, master_files.select("path"))).dropna(
        subset="set_id"
    )
    mismatched_files = labels.join(
        master_files, ["path", "set_id", "volume"], "left_anti"
    )
    paths_to_read = master_files.select("path").join(
        mismatched_files, "path", "left_anti"
    )
    sheet_rows = store(decode_listing(Listing(folder, paths_to_read), "path"))
    entries = materialize(select_columns_by_header(sheet_rows, [NAME, TARGET]))
    entries = entries.withColumnRenamed("source", "path")
    row_order = col("volume") * MAX_ROWS + col("row_idx")
    edited = lookup_join(entries, master_files, ["path"]).select(
        "source", NAME, TARGET, row_order
    )

    unreadable_files = master_files.join(
        entries.select("path").distinct(), "path", "left_anti"
    )
    version.write(UNREADABLE_MASTERS, unreadable_files.select("source", "file"))
    fallback_sources = version.read(UNREADABLE_MASTERS).select("source").distinct()
    delivered_master = lookup_join(
        previous.read(MASTER_TABLE), fallback_sources, BY_SOURCE, "left_semi"
    )
    fallback = extract_mapping(delivered_master, BY_SOURCE).drop("row_order")
    if ABSENT_NAMES in previous.tables:
        fallback = fallback.union(previous.read(ABSENT_NAMES))
    return effective_mapping(
        fallback.withColumn("row_order", lit(0)).union(edited), BY_SOURCE
    )
