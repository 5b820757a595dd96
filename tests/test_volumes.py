"""Tests that multi-file spreadsheets are read in full or rejected. All names are fictional."""

import io
import shutil
import zipfile
from pathlib import Path

import pytest
from ebbline.errors import InvalidInputError, MissingInputError
from ebbline.functions.volumes import LABEL_SHEET
from ebbline.operators.mapping import NAME, effective_mapping
from ebbline.plans.analytics import MATRIX, SUMMARY, publish_analytics
from ebbline.plans.customers import import_master, load_active_mapping
from ebbline.plans.deliverables import analytics_in_workbook, build_analytics_sheets
from ebbline.plans.deliveries import (
    RECEIVED_FILES,
    SPREADSHEETS,
    publish_delivery_check,
)
from ebbline.plans.reports import CELLS, publish_segment_matrix
from ebbline.schemas import PRIOR_MASTER, REVENUE_DETAIL
from ebbline.sources.details import read_detail
from ebbline.sources.masters import EDITABLE_COPY, read_master
from ebbline.sources.xlsx_reader import read_sheet_titles
from tests.support import make_detail_row, create_df

DETAIL_ROWS = [make_detail_row(f"NAME {n % 7}", n % 5, 10) for n in range(35)]
MASTER_ROWS = [(n, f"NAME {n}", f"NAME {n}", None) for n in range(7)]
READERS = {
    "detail": read_detail,
    "master": read_master,
    "analytics": analytics_in_workbook,
}


def drop_label_sheet(sheets):
    del sheets[LABEL_SHEET]


def test_master_csv_copy_with_extra_or_missing_files_is_rejected(
    spark, scattered, outputs
):
    version = import_master(create_df(spark, MASTER_ROWS, PRIOR_MASTER), outputs)
    first_file, *_, last_file = sorted(
        Path(version.path_of(EDITABLE_COPY)).glob("*.csv")
    )
    assert load_active_mapping(outputs).count() == len(MASTER_ROWS)
    shutil.copy(first_file, first_file.with_name("backup.csv"))
    with pytest.raises(InvalidInputError, match="backup.csv"):
        load_active_mapping(outputs)
    last_file.unlink()
    with pytest.raises(MissingInputError, match=last_file.name):
        read_master(spark, outputs.master.folder)
