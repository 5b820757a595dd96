"""Tests for building the customer master and reading back manual edits. Names are fictional."""

import csv
import random
from decimal import Decimal
from pathlib import Path

import pytest

from ebbline.errors import InvalidInputError, MissingInputError
from ebbline.operators.mapping import NAME, TARGET, effective_mapping
from ebbline.operators.master import Merge, build_master, extract_mapping
from ebbline.plans import customers
from ebbline.plans.loading import QUARANTINE
from ebbline.schemas import MASTER_EDITS, PRIOR_MASTER
from ebbline.sources.masters import EDITABLE_COPY, MASTER_TABLE, read_master
from ebbline.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    create_df,
    timestamp_at_hour,
    collect_sorted_rows,
)
from tests.workbook_files import build_workbooks

LARGEST = "NORTHWIND INC"
SMALLER = "NORTHWIND"
TYPO = "NORTHWIND INK"
DISTANT = "SOUTHWIND INK"
REVENUE = {SMALLER: 10, LARGEST: 50, TYPO: 20, DISTANT: 99, "ZETA": 1}


@pytest.fixture(scope="module")
def revenue(spark):
    rows = [(name.title(), Decimal(amount)) for name, amount in REVENUE.items()]
    return create_df(spark, rows, "customer_raw string, revenue decimal(28,6)")


def mapping_to_dict(mapping_df) -> dict[str, str]:
    return dict(collect_sorted_rows(mapping_df.select(NAME, TARGET)))


def list_csv_files(version) -> list[Path]:
    return sorted(Path(version.path_of(EDITABLE_COPY)).glob("*.csv"))


@pytest.mark.parametrize(
    ("merge", "merged"),
    [(Merge.NOTHING, []), (Merge.WHOLE_NAMES, [SMALLER, TYPO]), (Merge.HIGH_ROWS, [])],
)
def test_merge_modes(revenue, merge, merged):
    master_df = build_master(revenue, merge=merge)
    expected = {name: LARGEST if name in merged else name for name in REVENUE}
    assert mapping_to_dict(extract_mapping(master_df)) == expected
    high_targets_df = master_df.filter("confidence = 'HIGH'").select(TARGET).distinct()
    assert (collect_sorted_rows(high_targets_df) == [(LARGEST,)]) == (
        merge is not Merge.NOTHING
    )


def test_rerun_with_prior_master_preserves_mappings_and_flags_no_new_rows(revenue):
    prior_mapping_df = extract_mapping(build_master(revenue, merge=Merge.WHOLE_NAMES))
    rebuilt_df = build_master(revenue, prior_mapping_df)
    assert mapping_to_dict(extract_mapping(rebuilt_df)) == mapping_to_dict(
        prior_mapping_df
    )
    assert rebuilt_df.filter("is_new").isEmpty()


def test_incremental_matching_equals_full_rebuild_when_names_are_added_and_removed(
    spark, sample
):
    revenue_df = read_table(spark, sample, "revenue_long")
    earlier_df = revenue_df.filter("year <= 2020")
    later_df = revenue_df.filter("year >= 2019")
    incremental_df = build_master(later_df, matched_before=build_master(earlier_df))
    assert_tables_equal(incremental_df, build_master(later_df))


def test_editable_copy_round_trips_arbitrary_text_in_order(spark, scattered, outputs):
    rng = random.Random(6)
    tokens = [*" ,;\"'\\\n\r\t#=é𝔘\xa0\ufeff", "\r\n", "NULL", "NA", '""', "4100"]
    rows = [
        (
            row_order,
            *(
                "".join(rng.choices(tokens, k=rng.randrange(6))) or None
                for _ in range(3)
            ),
        )
        for row_order in range(1500)
    ]
    rows.append((1500, "long", "x" * 100_000, None))
    shuffled_df = create_df(spark, rng.sample(rows, len(rows)), PRIOR_MASTER)
    first_version = customers.import_master(shuffled_df, outputs)
    assert (
        collect_sorted_rows(
            customers.publish_reviewed_master(outputs).read(MASTER_TABLE)
        )
        == rows
    )
    assert collect_sorted_rows(first_version.read(MASTER_TABLE)) == rows

    row_orders = []
    for path in list_csv_files(first_version):
        with path.open(newline="", encoding="utf-8") as file:
            row_orders += [int(row["row_order"]) for row in csv.DictReader(file)]
    assert len(list_csv_files(first_version)) > 1 and row_orders == list(range(1501))


def test_editable_copy_is_readable_after_spreadsheet_save(spark, revenue, outputs):
    (path,) = list_csv_files(customers.import_master(build_master(revenue), outputs))
    with path.open(newline="", encoding="utf-8") as file:
        rows = list(csv.DictReader(file))
    rows[-1][TARGET] = "Zeta, Inc"
    rows.append({NAME: TYPO, TARGET: LARGEST, "remark": "added by hand"})
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(file, [*reversed(rows[0]), "remark"])
        writer.writeheader()
        writer.writerows(rows)
    expected = {name: name for name in REVENUE} | {"ZETA": "Zeta, Inc", TYPO: LARGEST}
    assert mapping_to_dict(customers.load_active_mapping(outputs)) == expected
    customers.publish_reviewed_master(outputs)
    assert mapping_to_dict(customers.load_active_mapping(outputs)) == expected


def test_last_row_takes_precedence_in_csv_without_row_order(spark, tmp_path):
    path = tmp_path / "master.csv"
    path.write_text(f"{NAME},{TARGET}\nA,Z\nA,B\nA,\nC,D\nC,E\n")
    assert mapping_to_dict(effective_mapping(read_master(spark, str(path)))) == {
        "A": "B",
        "C": "E",
    }


def test_reads_master_from_workbook(spark, tmp_path):
    rows = [["note", NAME, TARGET], [None, "A", "Z"], [], ["x", "A", "B"], [None, "C"]]
    (content,) = build_workbooks(
        [("m", "Master", *row) for row in enumerate(rows)]
    ).values()
    path = tmp_path / "customers.xlsx"
    path.write_bytes(content)
    assert mapping_to_dict(effective_mapping(read_master(spark, str(path)))) == {
        "A": "B"
    }


@pytest.mark.parametrize("name", ["master.csv", "master.xlsx", "master.parquet"])
def test_missing_or_invalid_master_raises(spark, tmp_path, name):
    path = tmp_path / name
    with pytest.raises(MissingInputError, match="Master not found"):
        read_master(spark, str(path))
    if name.endswith(".parquet"):
        spark.range(1).write.parquet(str(path))
    else:
        path.write_text("name,target\nA,B\n")
    with pytest.raises(InvalidInputError, match=NAME):
        read_master(spark, str(path))


def test_merging_edits_is_idempotent_and_preserves_earlier_versions(spark, outputs):
    initial_df = create_df(
        spark, [("A", "A"), ("B", "A"), ("C", "C")], f"{NAME} string, {TARGET} string"
    )
    edits = [(1, timestamp_at_hour(2), "A", "X"), (2, timestamp_at_hour(1), "A", "Y")]
    edits += [(3, timestamp_at_hour(0), "B", ""), (4, timestamp_at_hour(0), "", "Z")]
    first_version = customers.store_mapping(initial_df, outputs)
    for change_type in ("updated", "unchanged"):
        version = customers.merge_mapping_edits(
            create_df(spark, edits, MASTER_EDITS), outputs
        )
        merged_df = version.read(customers.MAPPING_TABLE)
        assert collect_sorted_rows(merged_df) == [
            ("A", "X", change_type, 1),
            ("C", "C", "unchanged", None),
        ]
        assert collect_sorted_rows(version.read(QUARANTINE)) == edits[-1:]
    assert collect_sorted_rows(
        first_version.read(customers.MAPPING_TABLE)
    ) == collect_sorted_rows(initial_df)
    assert mapping_to_dict(
        customers.load_active_mapping(outputs, outputs.mapping.folder)
    ) == mapping_to_dict(merged_df)
