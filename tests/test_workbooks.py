"""Tests for reading and writing xlsx files."""

import io
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from ebbline.operators.mapping import effective_mapping
from ebbline.plans import deliverables
from ebbline.plans.analytics import CONCENTRATION, SUMMARY, publish_analytics
from ebbline.plans.full_run import RunSettings, run_all
from ebbline.plans.loading import REJECTED
from ebbline.queries.ingest import upload_check, workbook_scan
from ebbline.queries.ingest_sql import UPLOAD_VERDICTS
from ebbline.queries.reports_sql import ANALYTICS_WORKBOOK_EXPORT
from ebbline.schemas import PRIOR_MASTER, REVENUE_DETAIL
from ebbline.sources.details import DETAIL_TABLE
from ebbline.sources.listings import Listing
from ebbline.sources.tables import read_table
from ebbline.sources.workbooks import decode_files, read_sheet_rows
from ebbline.sources.xlsx_reader import read_rows
from tests.support import (
    assert_tables_equal,
    create_df,
    sort_rows,
    month,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tests.workbook_files import decode_uploads, build_revenue_workbook, workbook


def test_read_rows_returns_stored_cell_values():
    shared_strings_xml = (
        "<si><t> padded </t></si><si><t/></si>"
        "<si><r><t>two </t></r><r><rPr><b/></rPr><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3"/><c r="B3" t="inlineStr"><is><t></t></is></c></row>'
        '<row><c><v>1.20E+03</v></c><c t="b"><v>0</v></c><c t="e"><v>#REF!</v></c><c/></row>'
        '<row r="9"><c r="A9"><f>1+1</f><v>2</v></c><c r="B9"><f>NOW()</f></c>'
        '<c r="AA9" t="str"><f>X</f><v>a_x000D_b</v></c></row>'
    )
    assert read_rows(
        workbook({"2020 ": rows_xml, "Empty & bare": ""}, shared_strings_xml)
    ) == [
        ("2020 ", 1, [None, " padded ", None, "two runs"]),
        ("2020 ", 3, ["1.20E+03", "FALSE", "#REF!"]),
        ("2020 ", 8, ["2", *[None] * 25, "a\rb"]),
        ("Empty & bare", 0, []),
    ]


def test_file_decoding_is_all_or_nothing(spark, tmp_path):
    valid_row = "<row><c><v>1</v></c></row>"
    # All files except the first are intentionally malformed.
    files = {
        "sound.xlsx": workbook({"A": valid_row}),
        "bad xml.xlsx": workbook({"A": valid_row, "B": "<row><c>"}),
        "bad string.xlsx": workbook(
            {"A": valid_row + '<row><c t="s"><v>5</v></c></row>'}
        ),
        "far column.xlsx": workbook({"A": '<row><c r="ZZZZZZZ1"><v>1</v></c></row>'}),
        "empty.xlsx": b"",
        "_text.xlsx": b"not a workbook",
    }
    for name, content in {**files, "_SUCCESS": b""}.items():
        (tmp_path / name).write_bytes(content)
    unreadable_rows = [(name, None, None, None) for name in list(files)[1:]]
    expected = sort_rows([("sound.xlsx", "A", 0, ["1"]), *unreadable_rows])
    assert collect_sorted_rows(read_sheet_rows(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_rows(read_sheet_rows(spark, str(tmp_path / "sound.xlsx")))
        == expected[-1:]
    )


def test_every_file_is_loaded_or_rejected_regardless_of_path(spark, tmp_path, outputs):
    names = [
        "_north.xlsm",
        "_south",
        ".east",
        "export 12:30.xlsx",
        "a*b",
        "100%",
        "%41",
        "[x]{y}",
    ]
    names += ["sub/deep/west.xlsx", "_sub/year=1/x", ".lone.crc", "_SUCCESS", "é 𝔘#?\\"]
    folder = tmp_path / "uploads"
    # A text file instead of a workbook, plus the checksum and marker files a writer leaves behind.
    non_workbook_files = {
        "sub/notes": b"text",
        "sub/.notes.crc": b"crc",
        "sub/_SUCCESS": b"",
    }
    for name, content in (
        dict.fromkeys(names, build_revenue_workbook({"Acme": 10})) | non_workbook_files
    ).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)

    sources_df = read_sheet_rows(spark, str(folder)).select("source").distinct()
    assert [source for (source,) in collect_sorted_rows(sources_df)] == sorted(
        [*names, "sub/notes"]
    )
    revenue_version = run_all(
        spark, RunSettings(str(folder), outputs.folder)
    ).revenue.current()
    assert collect_sorted_rows(
        revenue_version.read(DETAIL_TABLE).select(F.sum("revenue"))
    ) == [(10 * len(names),)]
    assert collect_sorted_rows(revenue_version.read(REJECTED)) == [
        ("sub/notes", None, "unreadable")
    ]
    assert revenue_version.notes["repeated_uploads"] == len(names) - 1


def test_file_listing_excludes_nested_output_folder(spark, tmp_path):
    for name in ("a.xlsx", "out/master/b", "outer/c"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    files_df = Listing.of(spark, str(tmp_path), output=f"{tmp_path}/out/").files
    assert collect_sorted_rows(files_df.select("path")) == [("a.xlsx",), ("outer/c",)]


def test_missing_listed_file_is_treated_as_unreadable(spark, tmp_path):
    files_df = Listing(
        str(tmp_path), create_df(spark, [("gone.xlsx",)], "path string")
    ).read()
    assert collect_sorted_rows(decode_files(files_df)) == [
        ("gone.xlsx", None, None, None)
    ]


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_upload_check_counts_findings_per_file(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_duckdb_sql(
        UPLOAD_VERDICTS, data_dir, sheet_rows=decode_uploads(data_dir)
    )
    assert_tables_equal(upload_check(spark, data_dir), expected)


def test_analytics_export_is_deterministic_and_complete_across_volumes(
    spark, awkward, outputs
):
    detail_df = read_table(spark, awkward, "revenue_detail")
    contents = []
    for input_df in (
        detail_df,
        detail_df.repartition(5).sortWithinPartitions(desc("revenue")),
    ):
        analytics = publish_analytics(input_df, outputs, count_warmup=True)
        export = deliverables.publish_analytics_workbook(
            analytics, outputs, rows_per_volume=15
        )
        files = Path(export.path_of(deliverables.FILES)).iterdir()
        contents.append({file.name: file.read_bytes() for file in files})
    assert len(contents[0]) > 7 and contents[0] == contents[1]

    path = deliverables.exported_analytics_path(export)
    values_df = deliverables.read_workbook_values(
        spark, path, deliverables.build_analytics_sheets(analytics)
    )
    assert_tables_equal(values_df, run_duckdb_sql(ANALYTICS_WORKBOOK_EXPORT, awkward))
    for name in (SUMMARY, CONCENTRATION):
        reloaded_df = deliverables.analytics_in_workbook(spark, path).read(name)
        assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
            analytics.read(name).select(*reloaded_df.columns)
        )


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
def test_workbook_scan_matches_reference_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_sorted_rows(workbook_scan(spark, data_dir)) == collect_sorted_rows(
        decode_uploads(data_dir)
    )
