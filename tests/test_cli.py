"""Tests for the CLI commands and configuration loading."""

import os
from pathlib import Path

import pytest

from ebbline.cli import main
from ebbline.errors import InvalidInputError
from ebbline.models.match_review import SCORED_LINKS
from ebbline.models.styles import MEMBERS
from ebbline.plans.analytics import DIFFERENCES, SUMMARY
from ebbline.plans.checks import UPLOADS
from ebbline.plans.corrections import read_customer_metrics
from ebbline.plans.deliverables import FILES, exported_analytics_path
from ebbline.plans.outputs import Outputs
from ebbline.plans.reports import LISTING, THRESHOLDS
from ebbline.queries import ingest_sql, predictions_sql, reports_sql, runs_sql
from ebbline.queries.common import cast_decimals_to_double
from ebbline.queries.ingest_sql import POSTINGS_TO_REVENUE_DETAIL
from ebbline.queries.masters_sql import MASTER_EDITS_UPSERT
from ebbline.sources.masters import MASTER_TABLE
from ebbline.sources.tables import read_table, table_path
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds
from tests.support import (
    assert_tables_equal,
    make_detail_row,
    collect_sorted_rows,
    run_duckdb_sql,
    write_tables,
)
from tests.workbook_files import build_revenue_workbook


def ebbline(outputs: Outputs, *args) -> None:
    assert main([*map(str, args), "--output", outputs.folder]) == 0


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory):
    """Run prepare-customers, prepare-revenue and analytics, and return their outputs."""
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("steps")))
    sheets_path, master_path = (
        table_path(awkward, name) for name in ("sheet_rows", "prior_master")
    )
    ebbline(
        outputs, "prepare-customers", "--input", sheets_path, "--master", master_path
    )
    ebbline(outputs, "prepare-revenue", "--input", sheets_path)
    ebbline(outputs, "analytics")
    return outputs


def test_individual_steps_match_full_run(awkward, published):
    summary_df = cast_decimals_to_double(published.analytics.current().read(SUMMARY))
    assert_tables_equal(summary_df, run_duckdb_sql(runs_sql.FULL_RUN_RESUME, awkward))
    counts = published.revenue.current().notes
    assert counts["customers_before"] > counts["customers_after"] == summary_df.count()


def test_churn_report_applies_tier_filter_and_config(published, tmp_path):
    def run_and_get_sections(*options) -> list[tuple]:
        ebbline(published, "churn-report", *options)
        return collect_sorted_rows(
            published.churn_report.current().read(LISTING).select("section").distinct()
        )

    assert run_and_get_sections() == [("HIGH VALUE CUSTOMERS",)]
    assert run_and_get_sections("--tier", "low-value") == [("OTHER CUSTOMERS",)]
    config_path = tmp_path / "strict.yaml"
    config_path.write_text("high_value:\n  peak_ttm_share_min: 99\n")
    assert run_and_get_sections("--tier", "all", "--config", config_path) == [
        ("OTHER CUSTOMERS",)
    ]


def test_run_applies_tier_warmup_and_confident_only_options(outputs, tmp_path):
    amounts = {
        "Acme": 600_000,
        "Acme Inc": 500_000,
        "Litware Labs": 1,
        "Litware Media": 2,
    }
    (tmp_path / "book.xlsx").write_bytes(build_revenue_workbook(amounts))
    options = (
        "--merge --confident-only --reports --tier low-value --count-warmup".split()
    )
    ebbline(outputs, "run", "--input", tmp_path / "book.xlsx", *options)
    summary_df = (
        outputs.analytics.current()
        .read(SUMMARY)
        .select("customer", "top10_ttm_persistence")
    )
    assert collect_sorted_rows(summary_df) == [
        ("ACME", 1),
        ("LITWARE LABS", 1),
        ("LITWARE MEDIA", 1),
    ]
    listing_df = outputs.churn_report.current().read(LISTING).select("customer")
    assert collect_sorted_rows(listing_df) == [("LITWARE LABS",), ("LITWARE MEDIA",)]
    confidence_df = (
        outputs.master.current().read(MASTER_TABLE).select("confidence").distinct()
    )
    assert collect_sorted_rows(confidence_df) == [(None,), ("HIGH",)]


def test_reports_can_use_separate_output_dir(published, outputs, capsys):
    for command in ("segment-matrix", "charts"):
        ebbline(outputs, command, "--analytics", published.analytics.folder)
    assert "Jan 2020 - Jan 2023" in capsys.readouterr().out
    assert len(outputs.charts.current().tables) == 4


def test_exported_workbooks_round_trip(awkward, published, outputs):
    ebbline(published, "workbooks")
    export_dir = Path(published.workbooks.current().path_of(FILES))
    expected_df = published.analytics.current().read(SUMMARY)
    ebbline(outputs, "analytics", "--detail", export_dir / "revenue_detail.xlsx")
    assert_tables_equal(outputs.analytics.current().read(SUMMARY), expected_df)
    sheets_path = table_path(awkward, "sheet_rows")
    ebbline(
        outputs,
        "run",
        "--input",
        sheets_path,
        "--master",
        export_dir / "customers.xlsx",
    )
    assert_tables_equal(outputs.analytics.current().read(SUMMARY), expected_df)


def test_churn_report_and_segment_matrix_include_thresholds(
    published, tmp_path, capsys
):
    config_path = tmp_path / "limits.yaml"
    config_path.write_text(
        "high_value: {lifetime_revenue_min: 2500000, peak_ttm_share_min: 0.125}\n"
    )
    for command in ("churn-report", "segment-matrix"):
        ebbline(published, command, "--config", config_path)
        assert "peak ttm share min: 0.125" in capsys.readouterr().out
        thresholds_df = (
            published.of(command.replace("-", "_")).current().read(THRESHOLDS)
        )
        assert collect_sorted_rows(thresholds_df) == [
            (2_500_000, 0.125, 6, 18, "Jan 2020 - Jan 2023")
        ]
    listing_df = published.churn_report.current().read(LISTING)
    rules = {row.section_rule for row in listing_df.collect()}
    assert rules == {"Lifetime >= $2M OR Peak TTM Share >= 12%"}


def test_analytics_prints_counts_and_supports_count_warmup(outputs, tmp_path, capsys):
    rows = [make_detail_row(name, offset, 1) for name in "AB" for offset in (0, 0, 2)]
    detail_path = table_path(
        write_tables(tmp_path / "data", revenue_detail=rows), "revenue_detail"
    )
    for options, persistence in [([], 0), (["--count-warmup"], 1)]:
        ebbline(outputs, "analytics", "--detail", detail_path, *options)
        summary_df = outputs.analytics.current().read(SUMMARY)
        assert (
            collect_sorted_rows(summary_df.select("top10_ttm_persistence"))
            == [(persistence,)] * 2
        )
    stdout = capsys.readouterr().out
    for expected_text in (
        "start date: 2020-01-01",
        "end date: 2020-03-01",
        "records: 6",
        "customers: 2",
    ):
        assert expected_text in stdout


def test_reports_read_exported_analytics_workbook(awkward, outputs, tmp_path, capsys):
    ebbline(
        outputs,
        "analytics",
        "--detail",
        table_path(awkward, "revenue_detail"),
        "--workbooks",
    )
    workbook_path = exported_analytics_path(outputs.analytics_workbook.current())
    profiles_path = table_path(awkward, "threshold_profiles")
    ebbline(
        outputs,
        "profile-reports",
        "--analytics",
        workbook_path,
        "--profiles",
        profiles_path,
    )
    expected = run_duckdb_sql(reports_sql.REPORTS_FROM_WORKBOOK, awkward)
    listing_df = (
        outputs.profile_reports.current().read(LISTING).select(*expected.column_names)
    )
    assert_tables_equal(cast_decimals_to_double(listing_df), expected)

    (tmp_path / "other.xlsx").write_bytes(build_revenue_workbook({"Acme": 1}))
    for name, message in [
        ("none.xlsx", "workbook not found"),
        ("other.xlsx", "lacks a sheet"),
    ]:
        assert (
            main(
                ["charts", f"--analytics={tmp_path / name}", "--output", outputs.folder]
            )
            == 1
        )
        assert message in capsys.readouterr().err


def test_compare_lists_differences_between_runs(spark, outputs, tmp_path):
    run_dirs = []
    for name, amounts in [
        ("before", {"A": 1, "B": 2, "C": 3}),
        ("after", {"B": 3, "C": 3}),
    ]:
        rows = [
            make_detail_row(customer, 0, amount) for customer, amount in amounts.items()
        ]
        run_dirs.append(write_tables(tmp_path / name, revenue_detail=rows))
        detail_path = table_path(run_dirs[-1], "revenue_detail")
        ebbline(Outputs(spark, run_dirs[-1]), "analytics", "--detail", detail_path)
    ebbline(outputs, "compare", "--before", run_dirs[0], "--after", run_dirs[1])
    differences = collect_sorted_rows(outputs.comparison.current().read(DIFFERENCES))
    assert [row[:4] for row in differences] == [
        ("A", "removed", 1, None),
        ("B", "changed", 2, 3),
    ]


INPUT_TABLES_BY_FLAG = {
    "--input": "sheet_rows",
    "--master": "prior_master",
    "--edits": "master_edits",
    "--postings": "revenue_postings",
    "--detail": "revenue_detail",
    "--restatements": "restatements",
    "--links": "name_links",
}


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        ("validate --input", "validation/rejected", ingest_sql.INGEST_VALIDATION),
        (
            "update-mapping --master --edits",
            "mapping/entries.parquet",
            MASTER_EDITS_UPSERT,
        ),
        (
            "prepare-postings --postings --master",
            "revenue/detail",
            POSTINGS_TO_REVENUE_DETAIL,
        ),
        ("lapse-risk --detail", "lapse_risk/held_out", predictions_sql.LAPSE_OUTCOMES),
        (
            "revenue-forecast --detail",
            "forecast/held_out",
            predictions_sql.YEAR_ON_YEAR,
        ),
        (
            "buying-styles --detail",
            f"buying_styles/{MEMBERS}",
            predictions_sql.STYLE_MEASURES,
        ),
        (
            "match-model --links",
            f"match_model/{SCORED_LINKS}",
            predictions_sql.LINK_ROLES,
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_commands_publish_their_results(awkward, outputs, command, table, sql):
    (name, *flags), (job, table) = command.split(), table.split("/")
    ebbline(
        outputs,
        name,
        *[
            f"{flag}={table_path(awkward, INPUT_TABLES_BY_FLAG[flag])}"
            for flag in flags
        ],
    )
    expected = run_duckdb_sql(sql, awkward)
    result_df = outputs.of(job).current().read(table).select(*expected.column_names)
    assert_tables_equal(cast_decimals_to_double(result_df), expected)


def test_restate_refreshes_customer_metrics(awkward, outputs):
    flags = ("--detail", "--restatements")
    ebbline(
        outputs,
        "restate",
        *[
            f"{flag}={table_path(awkward, INPUT_TABLES_BY_FLAG[flag])}"
            for flag in flags
        ],
    )
    metrics_df = cast_decimals_to_double(
        read_customer_metrics(outputs.figures.current())
    )
    assert_tables_equal(
        metrics_df, run_duckdb_sql(runs_sql.SUMMARY_INCREMENTAL_REFRESH, awkward)
    )


def test_check_detects_duplicate_uploads(outputs, tmp_path, capsys):
    (tmp_path / "uploads").mkdir()
    for mtime, (name, amount) in enumerate(
        [("b.xlsx", 1), ("a.xlsx", 1), ("c.xlsx", 2)]
    ):
        (tmp_path / "uploads" / name).write_bytes(
            build_revenue_workbook({"Acme": amount})
        )
        os.utime(tmp_path / "uploads" / name, (mtime, mtime))
    ebbline(outputs, "check", "--input", tmp_path / "uploads")
    assert "repeated uploads: 1" in capsys.readouterr().out
    uploads = collect_sorted_rows(
        outputs.checks.current().read(UPLOADS).select("source", "copy_of")
    )
    assert uploads == [("a.xlsx", "b.xlsx"), ("b.xlsx", None), ("c.xlsx", None)]


def test_check_reports_each_data_quality_issue_type(awkward, published):
    ebbline(published, "check", "--input", table_path(awkward, "sheet_rows"))
    check_results = published.checks.current()
    expected_unparsed = run_duckdb_sql(ingest_sql.UNPARSED_AMOUNTS, awkward)
    assert_tables_equal(check_results.read("lost_amounts"), expected_unparsed)
    assert check_results.notes["unreconciled_totals"] > 0
    issues = collect_sorted_rows(check_results.read("master_issues"))
    assert ("ACME INC", "untidy_target", "Acme Holdings ") in issues


def test_input_without_revenue_does_not_overwrite_master(published, tmp_path, capsys):
    version_before = published.master.current().number
    assert main(["run", "--input", str(tmp_path), "--output", published.folder]) == 1
    assert "No revenue was loaded" in capsys.readouterr().err
    assert published.master.current().number == version_before


def test_query_runs_by_name(awkward, outputs, capsys):
    ebbline(outputs, "query", "monthly_totals", "--data", awkward)
    result_df = outputs.of("queries/monthly_totals").current().read("result")
    assert_tables_equal(result_df, run_duckdb_sql(ingest_sql.MONTHLY_TOTALS, awkward))
    assert (
        main(["query", "read_table", "--data", awkward, "--output", outputs.folder])
        == 1
    )
    assert "no query called read_table" in capsys.readouterr().err


def test_stream_processes_inbox_files(spark, awkward, outputs, tmp_path, capsys):
    read_table(spark, awkward, "revenue_postings").write.parquet(
        str(tmp_path / "inbox")
    )
    ebbline(outputs, "stream", "customer-activity", "--inbox", tmp_path / "inbox")
    assert "holds 27 rows" in capsys.readouterr().out


def test_missing_input_prints_readable_error(outputs, capsys):
    assert main(["analytics", "--output", outputs.folder]) == 1
    assert capsys.readouterr().err.startswith("error: Revenue detail not found")


def test_example_config_matches_defaults():
    config_path = Path(__file__).parents[1] / "conf" / "thresholds.yaml"
    assert Thresholds.from_file(config_path) == DEFAULT_THRESHOLDS


@pytest.mark.parametrize(
    "sections",
    [{"status": {"activ_max": 3}}, {"status": {"active_max": "3"}}, {"active_max": 3}],
)
def test_invalid_config_is_rejected(sections):
    with pytest.raises(InvalidInputError):
        Thresholds.from_sections(sections)
