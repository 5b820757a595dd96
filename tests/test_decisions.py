"""Tests that manual name mapping edits are detected and preserved. All names are fictional."""

from pathlib import Path

import pytest

from ebbline.errors import InvalidInputError
from ebbline.operators.mapping import NAME, TARGET
from ebbline.plans.analytics import SUMMARY
from ebbline.plans.customers import publish_reviewed_master, load_active_mapping
from ebbline.plans.deliverables import FILES, exported_master_path, publish_workbooks
from ebbline.plans.full_run import RunSettings, run_all
from ebbline.plans.per_workbook import publish_per_workbook
from ebbline.sources.masters import EDITABLE_COPY, MASTER_TABLE
from ebbline.sources.workbooks import read_sheet_rows
from tests.support import collect_sorted_rows
from tests.workbook_files import edit_master_target, build_revenue_workbook

NORTH_REVENUE = {"Acme": 10, "Brill": 20}


@pytest.fixture
def uploads(tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "north.xlsx").write_bytes(build_revenue_workbook(NORTH_REVENUE))
    (upload_dir / "south.xlsx").write_bytes(build_revenue_workbook({"Zeta": 5}))
    return upload_dir


def entries(version):
    return collect_sorted_rows(
        version.read(MASTER_TABLE).select(NAME, TARGET, "is_new")
    )


def get_active_mapping(outputs):
    return dict(collect_sorted_rows(load_active_mapping(outputs).select(NAME, TARGET)))


def edit_target_in_csv(outputs, name, old_target, new_target):
    for path in Path(outputs.master.current().path_of(EDITABLE_COPY)).glob("*.csv"):
        path.write_text(
            path.read_text().replace(f"{name},{old_target},", f"{name},{new_target},")
        )


def test_csv_and_excel_edits_persist_after_workbook_rejection(spark, uploads, outputs):
    settings = RunSettings(str(uploads), outputs.folder)
    export = publish_workbooks(run_all(spark, settings), rows_per_volume=2)
    first_workbook = Path(exported_master_path(export))
    second_workbook = Path(export.path_of(FILES), "customers-2.xlsx")
    edit_target_in_csv(outputs, "ACME", "ACME", "ACME HOLDINGS")
    edit_master_target(first_workbook, "BRILL", "BRILL", "Brill Group")
    edit_master_target(second_workbook, "ZETA", "ZETA", "")

    (uploads / "north.xlsx").write_bytes(
        build_revenue_workbook(NORTH_REVENUE, heading="Nmae")
    )
    assert entries(run_all(spark, settings).master.current()) == [
        ("ZETA", "ZETA", True)
    ]
    publish_reviewed_master(outputs)
    (uploads / "north.xlsx").write_bytes(build_revenue_workbook(NORTH_REVENUE))
    assert entries(run_all(spark, settings).master.current()) == [
        ("ACME", "ACME HOLDINGS", False),
        ("BRILL", "Brill Group", False),
        ("ZETA", "ZETA", False),
    ]
    summary_df = outputs.analytics.current().read(SUMMARY)
    revenue_by_customer = dict(row[:2] for row in collect_sorted_rows(summary_df))
    assert revenue_by_customer == {"ACME HOLDINGS": 10, "Brill Group": 20, "ZETA": 5}

    edit_master_target(first_workbook, "BRILL", "Brill Group", "BRILL")
    assert get_active_mapping(outputs) == {
        "ACME": "ACME HOLDINGS",
        "BRILL": "BRILL",
        "ZETA": "ZETA",
    }

    edit_master_target(first_workbook, "BRILL", "BRILL", "One Way")
    edit_target_in_csv(outputs, "BRILL", "BRILL", "Another")
    with pytest.raises(InvalidInputError, match="disagree on BRILL"):
        get_active_mapping(outputs)
    second_workbook.write_text("saved as text")
    with pytest.raises(InvalidInputError, match="cannot be read: .*customers-2.xlsx"):
        get_active_mapping(outputs)


def test_per_workbook_edits_persist_when_workbook_is_rejected_or_missing(
    spark, uploads, outputs
):
    def publish_uploads(path=uploads):
        return publish_per_workbook(read_sheet_rows(spark, str(path)), outputs)

    edit_master_target(
        Path(publish_uploads().path_of(FILES), "north.xlsx/customers.xlsx"),
        "ACME",
        "ACME",
        "X",
    )
    (uploads / "north.xlsx").write_bytes(
        build_revenue_workbook(NORTH_REVENUE, heading="Nmae")
    )
    assert entries(publish_uploads(uploads / "north.xlsx")) == []
    (uploads / "north.xlsx").write_bytes(build_revenue_workbook(NORTH_REVENUE))
    expected_mapping = {"ACME": "X", "BRILL": "BRILL", "ZETA": "ZETA"}
    assert entries(publish_uploads()) == [
        (*entry, False) for entry in expected_mapping.items()
    ]


def test_resume_detects_master_change_and_same_size_input_change(
    spark, uploads, outputs
):
    master_path = uploads.parent / "master.csv"
    settings = RunSettings(str(uploads), outputs.folder, master=str(master_path))

    def resume_run():
        summary_df = (
            run_all(spark, settings, resume=True).analytics.current().read(SUMMARY)
        )
        return (
            outputs.runs.current().number,
            [row[:2] for row in collect_sorted_rows(summary_df)][1:],
        )

    master_path.write_text(f"{NAME},{TARGET}\nACME,OLD\n")
    assert resume_run() == resume_run() == (1, [("OLD", 10), ("ZETA", 5)])
    master_path.write_text(f"{NAME},{TARGET}\nACME,NEW\n")
    assert resume_run() == (2, [("NEW", 10), ("ZETA", 5)])
    (uploads / "south.xlsx").write_bytes(build_revenue_workbook({"Zeta": 6}))
    assert resume_run() == (3, [("NEW", 10), ("ZETA", 6)])
