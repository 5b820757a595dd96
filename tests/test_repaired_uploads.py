"""Tests for what is recomputed after uploads are repaired. All names are fictional."""

from decimal import Decimal

from ebbline.operators import matching
from ebbline.plans.customers import publish_master
from ebbline.plans.loading import Loaded
from ebbline.sources import xlsx_reader
from ebbline.sources.masters import MASTER_TABLE
from tests.support import assert_tables_equal, create_df, collect_sorted_rows
from tests.workbook_files import build_revenue_workbook


def test_reappearing_names_are_not_rematched(spark, outputs, monkeypatch):
    compared_names = []
    original_find = matching.find_added_duplicates

    def find_spy(added_df, *args):
        compared_names.extend(collect_sorted_rows(added_df))
        return original_find(added_df, *args)

    def publish_and_read_master(names):
        rows = [(name, name, Decimal(1)) for name in names]
        revenue_df = create_df(
            spark, rows, "customer_raw string, customer string, revenue decimal(28, 6)"
        )
        errors_df = create_df(spark, [], "source string, sheet string, error string")
        return publish_master(Loaded(revenue_df, errors_df), outputs).read(MASTER_TABLE)

    monkeypatch.setattr(matching, "find_added_duplicates", find_spy)
    names = [
        "ZETA",
        "LITWARE LABS",
        "LITWARE MEDIA",
        "WOODGROVE BANK",
        "WOODGROVE BANKING CO",
    ]
    initial_df, _, restored_df = map(publish_and_read_master, [names, names[:2], names])
    assert compared_names == []
    assert restored_df.dropna(subset="potential_duplicate").count() == 4
    assert_tables_equal(restored_df, initial_df)


def test_streaming_read_matches_in_memory_read(monkeypatch):
    content = build_revenue_workbook(
        {f"Customer {number}": number for number in range(40)}
    )
    in_memory_rows = xlsx_reader.read_rows(content)
    monkeypatch.setattr(xlsx_reader, "_WHOLE_PART_BYTES", 64)
    assert len(in_memory_rows) > 40
    assert xlsx_reader.read_rows(content) == in_memory_rows
