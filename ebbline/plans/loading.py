"""Validate raw sheets and load their revenue: the first step of every job that reads sheets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbline.errors import InvalidInputError
from ebbline.operators.joins import lookup_join
from ebbline.operators.sheets import (
    extract_customer_lines,
    detect_sheet_layouts,
    trim_trailing_empty_months,
    unpivot_months,
    find_workbook_errors,
)
from ebbline.plans.outputs import Outputs
from ebbline.session import Materializer, ensure_min_partitions, materialize, spool
from ebbline.sources.versions import Version

REJECTED = "rejected"
QUARANTINE = "quarantine"
MAX_REPORTED_ERRORS = 5


@dataclass(frozen=True)
class Loaded:
    """The ``revenue`` rows of valid workbooks and the errors (``faults``) of invalid ones."""

    revenue: DataFrame
    faults: DataFrame


def load_sheets(
    rows: DataFrame,
    strict: bool = False,
    by: Sequence[str] = (),
    store: Materializer = spool,
) -> Loaded:
    """Flatten sheet rows and trim trailing empty months. With ``strict``, raise on workbook errors.

    ``store`` materializes one row per parsed customer line; months are unpivoted lazily on read.
    """
    layouts = materialize(detect_sheet_layouts(rows))
    errors = find_workbook_errors(layouts)
    if strict:
        _raise_on_workbook_errors(errors)
    customer_lines = store(extract_customer_lines(ensure_min_partitions(rows), layouts))
    return Loaded(
        trim_trailing_empty_months(unpivot_months(customer_lines), by), errors
    )


def validate_sheets(rows: DataFrame, outputs: Outputs, strict: bool = False) -> Version:
    """Publish validation errors and quarantine all rows of the invalid workbooks.

    With ``strict``, raise after publishing if there are any errors.
    """
    errors = materialize(find_workbook_errors(detect_sheet_layouts(rows)))
    quarantined = lookup_join(
        rows, errors.select("source").distinct(), ["source"], "left_semi"
    )
    with outputs.validation.publishing() as version:
        version.write_all({REJECTED: errors, QUARANTINE: quarantined})
    if strict:
        _raise_on_workbook_errors(errors)
    return version


def _raise_on_workbook_errors(errors: DataFrame) -> None:
    if count := errors.count():
        first_errors = errors.orderBy("source", "sheet").take(MAX_REPORTED_ERRORS)
        details = "; ".join(" ".join(filter(None, error)) for error in first_errors)
        raise InvalidInputError(
            f"{count} fault(s) in the workbooks, starting with: {details}"
        )
