"""Export published results as spreadsheets for users who don't query the tables directly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    inline,
    lit,
    make_date,
    posexplode,
    struct,
    unix_date,
    upper,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, StructField

from ebbline.functions.classes import rank_by_order
from ebbline.functions.volumes import WORKBOOK_EXTENSION
from ebbline.operators import reports
from ebbline.operators.book import RevenueLedger
from ebbline.operators.concentration import TOP_COUNTS
from ebbline.operators.master import extract_mapping
from ebbline.operators.revenue import matrix_by_year
from ebbline.plans.analytics import CONCENTRATION, MATRIX, METADATA, SUMMARY, Analytics
from ebbline.plans.outputs import Outputs
from ebbline.schemas import DATE, DOUBLE, LONG, MONEY_SUM, STRING, table
from ebbline.session import run_concurrently
from ebbline.sources.details import DETAIL_SHEET, DETAIL_TABLE
from ebbline.sources.files import Location
from ebbline.sources.masters import MASTER_SHEET, MASTER_TABLE, get_order_column
from ebbline.sources.spreadsheets import Spreadsheet
from ebbline.sources.versions import Version
from ebbline.sources.workbook_sink import ROWS_PER_VOLUME, Sheet, write_workbooks

FILES = "files"
FILE_INDEX = "file_index"
EXPORTED_MAPPING = "exported_mapping"
MASTER_WORKBOOK = "customers"
DETAIL_WORKBOOK = "revenue_detail"
ANALYTICS_WORKBOOK = "analytics"

# Maps each analytics table to its sheet title.
SHEET_TITLES = {
    METADATA: "Metadata",
    SUMMARY: "Customer_Summary",
    MATRIX: "Monthly_Matrix",
    CONCENTRATION: "Rolling_Concentration",
    "top_customers_lifetime": "Top25_Lifetime",
    "top_customers_ttm": "Top25_TTM",
    "top_customers_peak_share": "Top25_PeakTTMShare",
}

# Read schemas for the workbook's sheets, limited to the columns that reports and charts need.
_REPORT_SCHEMAS = {
    METADATA: table(property=STRING, value=STRING),
    SUMMARY: table(
        customer=STRING,
        lifetime_revenue=MONEY_SUM,
        ttm_revenue_last=MONEY_SUM,
        last_purchase_month=DATE,
        tenure_months=LONG,
        peak_ttm_share=DOUBLE,
    ),
    CONCENTRATION: table(
        date=DATE, **{f"top{n}_share_trailing_12m": DOUBLE for n in TOP_COUNTS}
    ),
}


def publish_workbooks(
    outputs: Outputs, rows_per_volume: int = ROWS_PER_VOLUME, min_volumes: int = 1
) -> Version:
    """Publish the latest master, revenue detail, analytics and reports as xlsx files.

    Each workbook is split into at least ``min_volumes`` files, e.g. one per reviewer. The version
    stores a snapshot of the exported mapping so that later edits to the workbook can be detected.
    """
    master_version = outputs.master.current()
    master = master_version.read(MASTER_TABLE)
    detail = outputs.revenue.current().read(DETAIL_TABLE)
    workbooks = build_result_workbooks(master, detail, outputs.analytics.current())
    with outputs.workbooks.publishing(master=master_version.number) as version:
        folder = version.path_of(FILES)
        file_index = write_workbooks(
            workbooks, folder, None, rows_per_volume, min_volumes
        )
        version.write_all(
            {FILE_INDEX: file_index, EXPORTED_MAPPING: extract_mapping(master)}
        )
        version.notes["export_digest"] = exported_master_digest(version)
    return version


def exported_master_path(export: Version) -> str:
    """Return the path of the master workbook in a version created by `publish_workbooks`."""
    return export.path_of(f"{FILES}/{MASTER_WORKBOOK}{WORKBOOK_EXTENSION}")


def exported_master_digest(export: Version) -> str | None:
    """Return a hash of all volumes of the master workbook, or None if it no longer exists."""
    if not Location(export.spark, exported_master_path(export)).exists():
        return None
    files = Spreadsheet.open(
        export.spark, exported_master_path(export), "Master"
    ).listing.read()
    return files.select(F.hex(bit_xor(xxhash64("volume", "content")))).first()[0]


def publish_analytics_workbook(
    analytics: Version, outputs: Outputs, rows_per_volume: int = ROWS_PER_VOLUME
) -> Version:
    """Publish only the seven ``analytics`` tables, as the workbook at `exported_analytics_path`."""
    workbooks = {ANALYTICS_WORKBOOK: build_analytics_sheets(analytics)}
    with outputs.analytics_workbook.publishing(**analytics.notes) as version:
        file_index = write_workbooks(
            workbooks, version.path_of(FILES), rows_per_volume=rows_per_volume
        )
        version.write(FILE_INDEX, file_index)
    return version


def exported_analytics_path(export: Version) -> str:
    """Return the path of the analytics workbook in a version that contains one."""
    return export.path_of(f"{FILES}/{ANALYTICS_WORKBOOK}{WORKBOOK_EXTENSION}")


def analytics_in_workbook(spark: SparkSession, path: str) -> Analytics:
    """Return an `Analytics` reader for an exported analytics workbook, which must be complete.

    Sheets are parsed lazily on first access; the matrix sheet is never parsed.
    """
    workbook = Spreadsheet.open(spark, path, "Analytics workbook")

    @cache
    def read_table(name: str) -> DataFrame:
        df = workbook.table(SHEET_TITLES[name], _REPORT_SCHEMAS[name])
        return df.fillna({"customer": ""}) if name == SUMMARY else df

    return Analytics(read_table)


def read_workbook_values(
    spark: SparkSession, path: str, sheets: Sequence[Sheet]
) -> DataFrame:
    """Read all workbook values in long format, for reconciliation against the source tables.

    ``sheets`` come from `build_analytics_sheets`. Each row has a ``sheet``, ``row_key`` and
    ``field``, and either a ``number_value`` or a ``text_value``. The matrix is keyed by month,
    with the customers as fields.
    """
    workbook = Spreadsheet.open(spark, path, "Analytics workbook")

    def read_sheet_values(sheet: Sheet) -> DataFrame:
        cells = workbook.table(sheet.title, sheet.rows.schema)
        melted = (
            _unpivot_matrix_cells(cells)
            if sheet.title == SHEET_TITLES[MATRIX]
            else _unpivot_table_cells(cells)
        )
        return melted.select(lit(sheet.title).alias("sheet"), "*")

    sheet_dfs = run_concurrently(
        spark, [partial(read_sheet_values, sheet) for sheet in sheets]
    )
    return reduce(DataFrame.union, sheet_dfs).dropna(
        "all", subset=["number_value", "text_value"]
    )


def _unpivot_table_cells(cells: DataFrame) -> DataFrame:
    def to_value_struct(field: StructField) -> Column:
        is_number = isinstance(field.dataType, NumericType)
        value = col(field.name)
        text = upper(value) if isinstance(field.dataType, BooleanType) else value
        return struct(
            lit(field.name).alias("field"),
            lit(value if is_number else None).cast("double").alias("number_value"),
            lit(None if is_number else text).cast("string").alias("text_value"),
        )

    key_field, *value_fields = cells.schema
    row_key = coalesce(col(key_field.name).cast("string"), lit("")).alias("row_key")
    return cells.select(row_key, inline(array(*map(to_value_struct, value_fields))))


def _unpivot_matrix_cells(cells: DataFrame) -> DataFrame:
    months = posexplode(array(*cells.drop("customer", "year").columns))
    return cells.select("customer", "year", months).select(
        make_date("year", col("pos") + 1, lit(1)).cast("string").alias("row_key"),
        coalesce("customer", lit("")).alias("field"),
        col("col").cast("double").alias("number_value"),
        lit(None).cast("string").alias("text_value"),
    )


def build_result_workbooks(
    master: DataFrame, detail: DataFrame, analytics: Version, by: Sequence[str] = ()
) -> dict[str, list[Sheet]]:
    """Build the sheets of the four workbooks, keyed by file name."""
    return {
        MASTER_WORKBOOK: [Sheet(MASTER_SHEET, master, col(get_order_column(master)))],
        DETAIL_WORKBOOK: [
            Sheet(DETAIL_SHEET, detail, unix_date("date"), col("customer"))
        ],
        ANALYTICS_WORKBOOK: build_analytics_sheets(analytics, by),
        "reports": _build_report_sheets(analytics.read(SUMMARY), by),
    }


def build_analytics_sheets(analytics: Version, by: Sequence[str] = ()) -> list[Sheet]:
    """Build the seven sheets of the analytics workbook; the first column of each is its row key."""
    tables = {name: analytics.read(name) for name in SHEET_TITLES}
    tables[MATRIX] = matrix_by_year(RevenueLedger(tables[MATRIX], by))
    sort_keys = {
        METADATA: (None, col("value")),
        SUMMARY: (-col("lifetime_revenue"), col("customer")),
        MATRIX: (col("year"), col("customer")),
        CONCENTRATION: (unix_date("date"), None),
    }
    default_sort_key = col("position"), None
    return [
        Sheet(SHEET_TITLES[name], tables[name], *sort_keys.get(name, default_sort_key))
        for name in tables
    ]


def _build_report_sheets(summary: DataFrame, by: Sequence[str]) -> list[Sheet]:
    listing = reports.churn_listing(summary, by)
    high_value, other = (
        listing.filter(col("section") == name) for name in reports.SECTIONS
    )
    section_order = rank_by_order("section", reports.SECTIONS)
    status_order = reports.status_sort_key()
    return [
        Sheet("High_Value_Customers", high_value, col("position")),
        Sheet("Other_Customers", other, col("position")),
        Sheet(
            "Churn_Subtotals",
            reports.churn_subtotals(summary, by),
            section_order,
            status_order,
        ),
        Sheet(
            "Segment_Matrix",
            reports.segment_matrix(summary, by),
            reports.tier_sort_key(),
            status_order,
        ),
        Sheet("Key_Insights", reports.segment_insights(summary, by)),
    ]
