"""Job that checks delivered spreadsheets for completeness, using only the received files.

All files in a folder and its subfolders are processed in one plan, regardless of spreadsheet count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from ebbline.errors import InvalidInputError
from ebbline.functions.money import amount
from ebbline.operators.joins import bulk_lookup_join
from ebbline.operators.mapping import NAME, TARGET
from ebbline.operators.volumes import (
    PRESENT,
    STRAY,
    UNREADABLE,
    audit_volumes,
    spoils_spreadsheet,
)
from ebbline.plans.analytics import SUMMARY
from ebbline.plans.deliverables import SHEET_TITLES
from ebbline.plans.outputs import Outputs
from ebbline.schemas import MONEY_SUM
from ebbline.session import materialize, temporary_spools
from ebbline.sources.details import DETAIL_SHEET
from ebbline.sources.listings import Listing
from ebbline.sources.masters import MASTER_SHEET
from ebbline.sources.spreadsheets import MAX_FILES_IN_ERROR, read_labels
from ebbline.sources.versions import Version
from ebbline.sources.workbooks import (
    select_columns_by_header,
    decode_listing,
    find_sources_with_headers,
)

SPREADSHEETS = "spreadsheets"
RECEIVED_FILES = "received_files"


@dataclass(frozen=True)
class DeliverableSpec:
    """A deliverable type, identified by its ``sheet`` and ``headings`` (customer column first)."""

    name: str
    sheet: str
    headings: tuple[str, ...]
    revenue: str | None = None


DELIVERABLE_SPECS = [
    DeliverableSpec("master", MASTER_SHEET, (NAME, TARGET)),
    DeliverableSpec(
        "revenue_detail", DETAIL_SHEET, ("customer", "date", "revenue"), "revenue"
    ),
    DeliverableSpec(
        "analytics",
        SHEET_TITLES[SUMMARY],
        ("customer", "lifetime_revenue"),
        "lifetime_revenue",
    ),
]


def publish_delivery_check(
    folder: str, outputs: Outputs, strict: bool = False
) -> Version:
    """Publish completeness checks for the ``spreadsheets`` in ``folder`` and for their files.

    ``received_files`` holds the states from `audit_volumes`, which flag missing and unexpected
    files. A volume is also marked unreadable if its expected table is corrupt or lacks its headers;
    rows edited, added or removed by users are allowed. A complete spreadsheet (``is_whole``) that
    matches one of the `DELIVERABLE_SPECS` gets control totals: ``records``, ``customers`` and
    ``revenue``. Unexpected (stray) files affect neither completeness nor totals. With ``strict``,
    raise after publishing if any spreadsheet is incomplete.
    """
    listing = Listing.of(outputs.spark, folder, "Delivery", output=outputs.folder)
    audit = materialize(audit_volumes(read_labels(listing)))
    known_sheets = array_intersect(
        "sheets", lit([spec.sheet for spec in DELIVERABLE_SPECS])
    )
    volumes = audit.filter(col("state") == PRESENT).withColumn("sheets", known_sheets)
    volumes = materialize(
        volumes.filter("size(sheets) > 0").join(listing.files.hint("merge"), "path")
    )

    spools = temporary_spools(outputs.spark, drop_shuffles=False)
    with outputs.deliveries.publishing() as version, spools as store:
        rows = store(decode_listing(Listing(listing.folder, volumes), "path", "sheets"))
        unreadable = _find_volumes_missing_tables(volumes, rows).withColumn(
            "found", lit(UNREADABLE)
        )
        files = audit.join(unreadable, "path", "left").withColumn(
            "state", coalesce("found", "state")
        )
        version.write(
            RECEIVED_FILES, files.select("spreadsheet", "volume", "path", "state")
        )
        version.write(
            SPREADSHEETS,
            _summarize_spreadsheet_checks(version.read(RECEIVED_FILES), volumes, rows),
        )
        version.notes.update(
            version.read(RECEIVED_FILES).groupBy("state").count().collect()
        )
    if strict:
        _raise_on_invalid_files(version.read(RECEIVED_FILES))
    return version


def _filter_by_deliverable(volumes: DataFrame, spec: DeliverableSpec) -> DataFrame:
    return volumes.filter(array_contains("sheets", spec.sheet))


def _find_volumes_missing_tables(volumes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the ``path`` of each volume with an expected table missing from ``rows``."""
    missing_dfs = []
    for spec in DELIVERABLE_SPECS:
        valid_sources = find_sources_with_headers(
            rows.filter(col("sheet") == spec.sheet), spec.headings
        )
        missing_dfs.append(
            _filter_by_deliverable(volumes, spec).join(
                valid_sources.toDF("path"), "path", "left_anti"
            )
        )
    return reduce(DataFrame.union, missing_dfs).select("path").distinct()


def _summarize_spreadsheet_checks(
    files: DataFrame, volumes: DataFrame, rows: DataFrame
) -> DataFrame:
    checks = files.dropna(subset="spreadsheet").groupBy("spreadsheet")
    checks = checks.agg(
        count("volume").alias("volumes"),
        count_if(col("state") == STRAY).alias("strays"),
        (~bool_or(spoils_spreadsheet())).alias("is_whole"),
    )
    totals = reduce(
        DataFrame.union,
        [_control_totals(volumes, rows, spec) for spec in DELIVERABLE_SPECS],
    )
    metric_cols = ["records", "customers", "revenue"]
    return checks.join(totals, "spreadsheet", "left").select(
        "spreadsheet",
        "deliverable",
        "volumes",
        "strays",
        "is_whole",
        *[when(col("is_whole"), col(name)).alias(name) for name in metric_cols],
    )


def _control_totals(
    volumes: DataFrame, rows: DataFrame, spec: DeliverableSpec
) -> DataFrame:
    sources = _filter_by_deliverable(volumes, spec).select(
        col("path").alias("source"), "spreadsheet"
    )
    records = select_columns_by_header(
        rows.filter(col("sheet") == spec.sheet), spec.headings
    )
    # Add a null-valued row per volume so that empty tables also get totals.
    records = bulk_lookup_join(records, sources, ["source"]).unionByName(
        sources, allowMissingColumns=True
    )
    revenue = F.sum(amount(col(spec.revenue))) if spec.revenue else lit(None)
    return records.groupBy("spreadsheet").agg(
        lit(spec.name).alias("deliverable"),
        count("row_idx").alias("records"),
        count_distinct(spec.headings[0]).alias("customers"),
        revenue.cast(MONEY_SUM).alias("revenue"),
    )


def _raise_on_invalid_files(files: DataFrame) -> None:
    if (
        invalid_files := files.filter(spoils_spreadsheet())
        .orderBy("path")
        .take(MAX_FILES_IN_ERROR)
    ):
        details = ", ".join(f"{row.path} is {row.state}" for row in invalid_files)
        raise InvalidInputError(f"The delivery isn't whole: {details}")
