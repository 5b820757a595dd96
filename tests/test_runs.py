"""End-to-end pipeline tests: file inputs, reruns, failure recovery and per-workbook runs."""

from pathlib import Path
from threading import Event

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, desc

from ebbline.errors import MissingInputError
from ebbline.functions.volumes import LABEL_SHEET
from ebbline.operators.candidates import EXHAUSTIVE
from ebbline.operators.length_tiles import LengthTileSearch
from ebbline.operators.master import Merge
from ebbline.plans.analytics import SUMMARY
from ebbline.plans.deliverables import FILES, SHEET_TITLES
from ebbline.plans.full_run import RunSettings, run_all
from ebbline.plans.outputs import Outputs
from ebbline.plans.per_workbook import (
    UNREADABLE_MASTERS,
    delivery_overview,
    publish_per_workbook,
)
from ebbline.queries import masters_sql, runs, runs_sql
from ebbline.queries.common import cast_decimals_to_double
from ebbline.sources.details import DETAIL_TABLE
from ebbline.sources.masters import MASTER_TABLE
from ebbline.sources.tables import read_table, table_path
from ebbline.sources.versions import Version
from ebbline.sources.xlsx_reader import read_rows
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    run_duckdb_sql,
    read_input_rows,
    write_tables,
)
from tests.workbook_files import decode_uploads, edit_master_target


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(runs.full_run, runs_sql.FULL_RUN_RESUME, id="under a master"),
        pytest.param(
            runs.full_run_merged_with_reports,
            runs_sql.MERGED_CHURN_LISTING,
            id="merged",
        ),
    ],
)
def test_full_run_from_files_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    expected = run_duckdb_sql(sql, data_dir, sheet_rows=decode_uploads(data_dir))
    assert_tables_equal(query(spark, data_dir), expected)


def test_resume_after_failure_in_each_stage_matches_uninterrupted_run(
    spark, awkward, outputs, monkeypatch
):
    settings = RunSettings(
        table_path(awkward, "sheet_rows"), outputs.folder, reports=True
    )
    original_write = Version.write
    for stage, table in [
        (outputs.master, MASTER_TABLE),
        (outputs.revenue, DETAIL_TABLE),
        (outputs.analytics, SUMMARY),
        (outputs.churn_report, "listing"),
    ]:

        def write_then_fail(version, name, *args, failing_table=table, **kwargs):
            original_write(version, name, *args, **kwargs)
            if name == failing_table:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Version, "write", write_then_fail)
            run_all(spark, settings, resume=True)
        assert stage.latest() is None

    rerun_steps = []
    run_all(spark, settings, resume=True, progress=rerun_steps.append)
    assert rerun_steps == ["churn_report"]
    (master,) = outputs.master.published()
    assert_tables_equal(
        master.read(MASTER_TABLE),
        run_duckdb_sql(masters_sql.PREPARE_CUSTOMERS, awkward),
    )
    empty_master = run_duckdb_sql("FROM prior_master WHERE false", awkward)
    for table, sql in [
        (outputs.revenue.current().read(DETAIL_TABLE), runs_sql.PREPARE_REVENUE_DETAIL),
        (outputs.analytics.current().read(SUMMARY), runs_sql.FULL_RUN_RESUME),
    ]:
        assert_tables_equal(
            cast_decimals_to_double(table),
            run_duckdb_sql(sql, awkward, prior_master=empty_master),
        )


def test_merged_summary_does_not_block_on_exhaustive_matching(
    spark, awkward, outputs, monkeypatch
):
    summary_written = Event()
    original_pairs = LengthTileSearch.pairs

    def delay_exhaustive_search(search, *args):
        assert search != EXHAUSTIVE or summary_written.wait(600)
        return original_pairs(search, *args)

    monkeypatch.setattr(LengthTileSearch, "pairs", delay_exhaustive_search)
    sheets_path, prior_master_path = (
        table_path(awkward, name) for name in ("sheet_rows", "prior_master")
    )
    settings = RunSettings(
        sheets_path, outputs.folder, prior_master_path, Merge.WHOLE_NAMES
    )
    run_all(
        spark, settings, progress=lambda step: step == SUMMARY and summary_written.set()
    )
    targets_df = (
        outputs.master.current().read(MASTER_TABLE).select("customer_master").distinct()
    )
    assert collect_sorted_rows(
        outputs.analytics.current().read(SUMMARY).select("customer")
    ) == collect_sorted_rows(targets_df)


def test_changed_input_starts_new_run_with_same_master(
    spark, awkward, outputs, tmp_path
):
    rows = read_input_rows(awkward, "sheet_rows")
    data_dir = write_tables(tmp_path / "data", sheet_rows=rows)
    settings = RunSettings(table_path(data_dir, "sheet_rows"), outputs.folder)
    before = collect_sorted_rows(
        run_all(spark, settings).analytics.current().read(SUMMARY)
    )

    write_tables(
        tmp_path / "data", sheet_rows=[*rows, ("plain.xlsx", "2020", 99, ["𝔘ncharted"])]
    )
    after = collect_sorted_rows(
        run_all(spark, settings, resume=True).analytics.current().read(SUMMARY)
    )
    assert outputs.master.current().notes["new_names"] == 1
    assert [row[:2] for row in after if row[0] != "𝔘NCHARTED"] == [
        row[:2] for row in before
    ]


def test_missing_inputs_fail_before_anything_is_published(spark, awkward, outputs):
    sheets_path = table_path(awkward, "sheet_rows")
    with pytest.raises(MissingInputError, match="Input not found"):
        run_all(spark, RunSettings(f"{awkward}/nothing", outputs.folder))
    with pytest.raises(MissingInputError, match="Master not found"):
        run_all(
            spark,
            RunSettings(sheets_path, outputs.folder, master=f"{awkward}/nothing.csv"),
        )
    assert not Path(outputs.folder).exists()


class TestPerWorkbook:
    OWNERS = ["plain.xlsx", "_odd name 100% [a].xlsx"]

    @pytest.fixture(scope="class")
    @classmethod
    def delivery(cls, spark, awkward, tmp_path_factory):
        outputs = Outputs(spark, str(tmp_path_factory.mktemp("owners")))
        return outputs, publish_per_workbook(
            read_table(spark, awkward, "sheet_rows"), outputs
        )

    @pytest.mark.parametrize("owner", OWNERS)
    def test_results_match_single_workbook_run(self, awkward, delivery, owner):
        all_rows = run_duckdb_sql("FROM sheet_rows", awkward)
        owner_inputs = {
            "sheet_rows": all_rows.filter(pc.field("source") == owner),
            "prior_master": run_duckdb_sql("FROM prior_master WHERE false", awkward),
        }
        for table, sql in [
            (MASTER_TABLE, masters_sql.PREPARE_CUSTOMERS),
            (DETAIL_TABLE, runs_sql.PREPARE_REVENUE_DETAIL),
            (SUMMARY, runs_sql.FULL_RUN_RESUME),
        ]:
            owner_df = (
                delivery[1].read(table).filter(col("source") == owner).drop("source")
            )
            assert_tables_equal(
                cast_decimals_to_double(owner_df),
                run_duckdb_sql(sql, awkward, **owner_inputs),
            )

    def test_writes_files_for_every_owner(self, delivery):
        _, version = delivery
        folder = Path(version.path_of(FILES))
        expected_files = [
            "analytics.xlsx",
            "customers.xlsx",
            "reports.xlsx",
            "revenue_detail.xlsx",
        ]
        overview = delivery_overview(version).collect()
        assert len(overview) == 5
        for owner in overview:
            assert owner.is_rejected == (owner.source not in self.OWNERS)
            file_names = sorted(path.name for path in (folder / owner.source).iterdir())
            assert file_names == (
                ["rejected.xlsx"] if owner.is_rejected else expected_files
            )

        rows = read_rows((folder / "plain.xlsx" / "analytics.xlsx").read_bytes())
        assert {sheet for sheet, _, _ in rows} == {*SHEET_TITLES.values(), LABEL_SHEET}
        summary_df = version.read(SUMMARY).filter("source = 'plain.xlsx'")
        ranked_rows = summary_df.orderBy(desc("lifetime_revenue"), "customer").collect()
        customer_column = [
            cells[0] for sheet, _, cells in rows if sheet == "Customer_Summary"
        ]
        assert customer_column == ["customer", *[row.customer for row in ranked_rows]]

    def test_master_edit_affects_only_its_owner_on_rerun(
        self, spark, awkward, delivery
    ):
        outputs, version = delivery
        owner = self.OWNERS[1]
        path = Path(version.path_of(FILES), owner, "customers.xlsx")
        name = read_rows(path.read_bytes())[1][2][0]
        edit_master_target(path, name, name, "RENAMED")
        Path(version.path_of(FILES), self.OWNERS[0], "customers.xlsx").write_text(
            "saved as text"
        )

        rerun = publish_per_workbook(read_table(spark, awkward, "sheet_rows"), outputs)
        renamed_df = rerun.read(SUMMARY).filter("customer = 'RENAMED'")
        assert collect_sorted_rows(renamed_df.select("source")) == [(owner,)]
        assert rerun.read(MASTER_TABLE).filter("is_new").isEmpty()
        assert collect_sorted_rows(rerun.read(UNREADABLE_MASTERS)) == [
            (self.OWNERS[0], "customers.xlsx")
        ]

    @pytest.mark.parametrize("folder", ["sample", "empty"])
    def test_overview_includes_all_uploads_and_revenue(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        overview_df = runs.per_workbook_deliverables(spark, data_dir)
        rows = decode_uploads(data_dir)
        expected = run_duckdb_sql(
            runs_sql.REVENUE_PER_UPLOAD, data_dir, sheet_rows=rows
        )
        assert_tables_equal(overview_df.select(expected.column_names), expected)
