"""Blanks and plain numbers use a fast path that returns the same amounts as the general parser."""

from decimal import Decimal

from pyspark.sql.functions import col, raise_error, zeroifnull

from ebbline.functions import money
from ebbline.schemas import MONEY
from tests.support import assert_tables_equal, create_df, collect_sorted_rows

PLAIN_AMOUNTS = ["0", "-0", "007", "12.5", "-1200.25", "0.000001", "9" * 18 + ".999999"]
NON_PLAIN_AMOUNTS = [
    "1.",
    ".5",
    "+3",
    " 4 ",
    "5\n",
    "1e3",
    "1,200",
    "0.0000005",
    "9" * 19,
    "9" * 23,
    "٣",
]


def test_blanks_and_plain_amounts_bypass_general_parser(spark, monkeypatch):
    monkeypatch.setattr(money, "_parsed", lambda cell: raise_error(cell).cast(MONEY))
    expected = {cell: Decimal(cell) for cell in PLAIN_AMOUNTS}
    expected |= dict.fromkeys([None, *money.ZERO_PLACEHOLDERS], 0)
    cells_df = create_df(spark, [(cell,) for cell in expected], "cell string")
    assert (
        dict(collect_sorted_rows(cells_df.select("cell", money.amount(col("cell")))))
        == expected
    )


def test_all_amounts_match_general_parser(spark):
    texts = [None, *money.ZERO_PLACEHOLDERS, *PLAIN_AMOUNTS, *NON_PLAIN_AMOUNTS]
    cells_df = create_df(spark, [(text,) for text in texts], "cell string")
    cell = col("cell")
    actual_df = cells_df.withColumn("amount", money.amount(cell))
    expected_df = cells_df.withColumn("amount", zeroifnull(money._parsed(cell)))
    assert actual_df.schema == expected_df.schema
    assert_tables_equal(actual_df, expected_df)
