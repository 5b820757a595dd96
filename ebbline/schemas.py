"""Schemas of the input tables and of the tables passed between jobs.

Monetary columns are decimal, so sums are deterministic regardless of partitioning.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(28, 6)
MONEY_SUM = DecimalType(38, 6)
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WORKBOOK_FILES = table(source=STRING, modified_at=TIMESTAMP, content=BinaryType())
SHEET_ROWS = table(source=STRING, sheet=STRING, row_idx=INT, cells=ArrayType(STRING))
REVENUE_LONG = table(
    date=DATE, year=INT, month=INT, customer_raw=STRING, revenue=MONEY, source=STRING
)
LOADED_REVENUE = table(
    source=STRING,
    date=DATE,
    year=INT,
    month=INT,
    customer_raw=STRING,
    customer=STRING,
    revenue=MONEY,
)
REVENUE_DETAIL = table(date=DATE, year=INT, month=INT, customer=STRING, revenue=MONEY)
VALIDATION_ERRORS = table(source=STRING, sheet=STRING, error=STRING)

PRIOR_MASTER = table(
    row_order=LONG,
    customer_normalized=STRING,
    customer_master=STRING,
    review_note=STRING,
)
CUSTOMER_MASTER = table(
    customer_normalized=STRING,
    customer_master=STRING,
    suggested_consolidation=STRING,
    raw_variations=STRING,
    potential_duplicate=STRING,
    confidence=STRING,
    merge_reason=STRING,
    similarity_score=DOUBLE,
    is_new=BOOLEAN,
    review_position=LONG,
)
MASTER_EDITS = table(
    edit_id=LONG,
    edited_at=TIMESTAMP,
    customer_normalized=STRING,
    customer_master=STRING,
)
NAME_LINKS = table(
    link_id=LONG,
    customer1=STRING,
    customer2=STRING,
    grade=STRING,
    same_customer=BOOLEAN,
)
DUPLICATE_PAIRS = table(
    customer1=STRING,
    customer2=STRING,
    similarity=DOUBLE,
    confidence=STRING,
    reason=STRING,
)

REVENUE_POSTINGS = table(
    posting_id=LONG,
    received_at=TIMESTAMP,
    invoice_date=DATE,
    customer_raw=STRING,
    revenue=MONEY,
)
RESTATEMENTS = table(
    restatement_id=LONG,
    received_at=TIMESTAMP,
    date=DATE,
    customer=STRING,
    revenue=MONEY,
)
THRESHOLD_PROFILES = table(
    profile=STRING,
    lifetime_revenue_min=MONEY,
    peak_ttm_share_min=DOUBLE,
    active_max=INT,
    inactive_max=INT,
)
ORDERS = table(o_custkey=LONG, o_totalprice=DOUBLE, o_orderdate=TIMESTAMP)
ORDER_CUSTOMERS = table(c_custkey=LONG, c_name=STRING)
