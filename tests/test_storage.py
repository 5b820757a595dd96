"""Tests for arbitrary file names on mounted storage and on storage only Spark can access."""

import pytest
from pyspark.sql.functions import col

from ebbline.functions.file_names import decode_file_name, encode_file_name
from ebbline.plans.analytics import SUMMARY
from ebbline.plans.deliverables import (
    FILE_INDEX,
    FILES,
    analytics_in_workbook,
    exported_analytics_path,
)
from ebbline.plans.full_run import RunSettings, run_all
from ebbline.plans.per_workbook import UNREADABLE_MASTERS, publish_per_workbook
from ebbline.queries.ingest import upload_check
from ebbline.sources.file_sink import save_contents
from ebbline.sources.listings import Listing
from ebbline.sources.workbooks import decode_files, read_sheet_rows, unpack_uploads
from tests.support import (
    create_df,
    timestamp_at_hour,
    collect_sorted_rows,
    write_tables,
)
from tests.workbook_files import edit_master_target, build_revenue_workbook

FILE_NAMES = [
    "a.xlsx",
    "_north",
    ".east",
    "12:30",
    "a*b",
    "100%",
    "%41",
    "[x]{y}",
    "é 𝔘#?\\",
]
FILE_NAMES += [
    "a,b.gz",
    "x._COPYING_",
    "_sub/year=1/x",
    "sub/.lone.crc",
    "escaped~/a~",
    "a+b c",
]
# Valid upload names in a table, but unusable as file names or indistinguishable from marker files.
INVALID_FILE_NAMES = [
    "north/b.xlsx",
    "../up",
    "/",
    "",
    ".",
    "..",
    "a.xlsx/b",
    "nul\0",
    "escaped~",
]
INVALID_FILE_NAMES += [
    "_SUCCESS",
    ".a.xlsx.crc",
    f".{'0' * 32}.pending",
    "é" * 400,
    "x" * 480,
]


def collect_sources(df):
    return {source for (source,) in collect_sorted_rows(df.select("source"))}


def test_file_name_encoding_round_trips_without_collisions(spark):
    names_df = create_df(
        spark, [(name,) for name in FILE_NAMES + INVALID_FILE_NAMES], "name string"
    )
    path = encode_file_name(col("name"))
    rows = collect_sorted_rows(names_df.select("name", path, decode_file_name(path)))
    assert all(name == decoded for name, _, decoded in rows)
    assert len({path for _, path, _ in rows}) == len(rows)
    assert ("a.xlsx", "a.xlsx", "a.xlsx") in rows


def test_files_are_written_and_read_byte_for_byte(spark, tmp_path, address):
    payloads = [b"", b"\0", b"\n", b"\xff\xfe\n\n", bytes(range(256)) * 3]
    files = {name: payloads[i % len(payloads)] for i, name in enumerate(FILE_NAMES)}
    folder = tmp_path / "saved"
    save_contents(
        create_df(spark, list(files.items()), "path string, content binary"),
        address(folder),
    )
    written_paths = [path for path in folder.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(folder)): path.read_bytes() for path in written_paths
    } == files
    reloaded_df = Listing.of(spark, address(folder)).read()
    assert dict(collect_sorted_rows(reloaded_df.select("source", "content"))) == files


def test_reads_every_upload_regardless_of_name(spark, tmp_path, address):
    names = FILE_NAMES + INVALID_FILE_NAMES
    uploads = [
        (name, build_revenue_workbook({"Acme": i})) for i, name in enumerate(names)
    ]
    uploads = create_df(spark, uploads, "source string, content binary")
    unpack_uploads(uploads, folder := address(tmp_path / "uploads [1]"))
    assert collect_sorted_rows(read_sheet_rows(spark, folder)) == collect_sorted_rows(
        decode_files(uploads)
    )
    assert collect_sources(read_sheet_rows(spark, f"{folder}/_north")) == {"_north"}


def test_checksum_files_are_detected_by_content(spark, tmp_path, address):
    for name in ("a.xlsx", ".a.xlsx.crc", "b.xlsx"):
        (tmp_path / name).write_bytes(build_revenue_workbook({"Acme": 1}))
    (tmp_path / ".b.xlsx.crc").write_bytes(b"crc\0\0\0\2\0 out of date")
    sheet_rows_df = read_sheet_rows(spark, address(tmp_path)).dropna(subset="sheet")
    assert collect_sources(sheet_rows_df) == {"a.xlsx", ".a.xlsx.crc", "b.xlsx"}


def test_missing_listed_file_is_read_as_empty(spark, tmp_path, address):
    (tmp_path / "here").write_bytes(b"1")
    files_df = Listing(
        address(tmp_path), create_df(spark, [("gone",), ("here",)], "path string")
    ).read()
    assert collect_sorted_rows(files_df.select("source", "content")) == [
        ("gone", b""),
        ("here", b"1"),
    ]


def test_upload_check_returns_one_row_per_source(spark, tmp_path):
    contents = {"a.xlsx": build_revenue_workbook({"Acme": 1}), "_SUCCESS": b""}
    contents |= dict.fromkeys(
        [".a.xlsx.crc", "north/b.xlsx"], build_revenue_workbook({"Acme": 2})
    )
    uploads = [
        (name, timestamp_at_hour(0), content) for name, content in contents.items()
    ]
    verdicts_df = upload_check(spark, write_tables(tmp_path, workbook_files=uploads))
    assert collect_sorted_rows(verdicts_df.select("source", "verdict", "copy_of")) == [
        (".a.xlsx.crc", "accepted", None),
        ("_SUCCESS", "unreadable", None),
        ("a.xlsx", "accepted", None),
        ("north/b.xlsx", "accepted", ".a.xlsx.crc"),
    ]


def test_full_run_and_workbook_export_work_on_remote_storage(spark, tmp_path, remote):
    (tmp_path / "uploads").mkdir()
    for name, amounts in {
        "_north.xlsx": {"Acme": 10},
        "south.xlsx": {"Zeta": 5},
    }.items():
        (tmp_path / "uploads" / name).write_bytes(build_revenue_workbook(amounts))
    settings = RunSettings(
        remote(tmp_path / "uploads"), remote(tmp_path / "out"), workbooks=True
    )
    export_path = exported_analytics_path(run_all(spark, settings).workbooks.current())
    summary_df = analytics_in_workbook(spark, export_path).read(SUMMARY)
    assert collect_sorted_rows(summary_df.select("customer", "lifetime_revenue")) == [
        ("ACME", 10),
        ("ZETA", 5),
    ]


def test_master_edits_persist_and_stay_isolated_for_any_owner_name(
    spark, tmp_path, outputs
):
    workbooks = {"north/b.xlsx": {"Acme": 1}, "..": {"Acme": 2, "Zeta": 3}}
    uploads = [
        (name, build_revenue_workbook(amounts)) for name, amounts in workbooks.items()
    ]
    sheet_rows_df = decode_files(
        create_df(spark, uploads, "source string, content binary")
    )
    first_version = publish_per_workbook(sheet_rows_df, outputs)
    folders = dict(
        collect_sorted_rows(first_version.read(FILE_INDEX).select("source", "folder"))
    )
    edited_path, other_path = (
        tmp_path / first_version.path_of(FILES) / folders[n] / "customers.xlsx"
        for n in workbooks
    )
    edit_master_target(edited_path, "ACME", "ACME", "RENAMED")
    other_path.write_bytes(edited_path.read_bytes())

    second_version = publish_per_workbook(sheet_rows_df, outputs)
    customers = collect_sorted_rows(
        second_version.read(SUMMARY).select("source", "customer")
    )
    assert customers == [("..", "ACME"), ("..", "ZETA"), ("north/b.xlsx", "RENAMED")]
    assert collect_sorted_rows(second_version.read(UNREADABLE_MASTERS)) == [
        ("..", "customers.xlsx")
    ]


def test_save_contents_rejects_path_traversal(spark, tmp_path, address):
    files_df = create_df(spark, [("../outside", b"1")], "path string, content binary")
    with pytest.raises(Exception, match="Not a file name"):
        save_contents(files_df, address(tmp_path / "inside"))
    assert not (tmp_path / "outside").exists()
