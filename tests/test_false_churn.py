"""Tests for detecting false churn caused by customer name variants. All names are fictional."""

from ebbline.cli import main
from ebbline.operators.false_churn import false_churn
from ebbline.operators.mapping import apply_mapping
from ebbline.plans.checks import FALSELY_CHURNED, PROPOSED_MERGES
from ebbline.sources.tables import read_table, table_path
from tests.support import make_detail_row, month, collect_sorted_rows, write_tables

# The data ends in month 30. The two misspellings only match transitively, via the correct spelling.
PURCHASES = [
    ("CONTOSO PHRAMA", 0, 90),
    ("CONTOSO PHARMA", 20, 5),
    ("CONTOSO PHARMA", 20, 5),
    ("CNOTOSO PHARMA", 30, -1),
    ("Acme ", 2, 7),
    ("ACME", 15, 7),
    ("ACME INC", 15, 1),
    ("ACME LTD", 30, 0),
    ("GONE", 1, 3),
    ("GONE INC", 2, 3),
    ("LITWARE LABS", 1, 3),
    ("LITWARE MEDIA", 30, 3),
    ("", 1, 3),
    (" ", 30, 3),
]


def test_audit_matches_transitively_and_proposed_merges_resolve_false_churn(
    spark, tmp_path, outputs
):
    data_dir = write_tables(
        tmp_path / "data", revenue_detail=[make_detail_row(*p) for p in PURCHASES]
    )
    detail_path = table_path(data_dir, "revenue_detail")
    assert (
        main(["false-churn", "--detail", detail_path, "--output", outputs.folder]) == 0
    )

    audit = outputs.false_churn.current()
    pharma_cluster_fields = ("CNOTOSO PHARMA", "CONTOSO PHRAMA", 99)
    assert collect_sorted_rows(audit.read(FALSELY_CHURNED)) == [
        ("ACME LTD", "Churned", None, 0, "Inactive", "ACME", "ACME", 15),
        ("Acme ", "Churned", month(2), 7, "Inactive", "ACME", "ACME", 15),
        ("CONTOSO PHARMA", "Inactive", month(20), 10, "Active", *pharma_cluster_fields),
        ("CONTOSO PHRAMA", "Churned", month(0), 90, "Active", *pharma_cluster_fields),
    ]
    assert audit.notes["customers"] == 4
    revenue_df = read_table(spark, data_dir, "revenue_detail")
    assert false_churn(apply_mapping(revenue_df, audit.read(PROPOSED_MERGES))).isEmpty()
