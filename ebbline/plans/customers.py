"""Jobs that build the customer master and merge reviewers' edits into it.

A master lists only the names that were loaded. Mappings for other names, such as those from a
rejected workbook, are stored in a separate table and reapplied when the names are loaded again.
"""

from __future__ import annotations

from itertools import islice, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from ebbline.errors import InvalidInputError
from ebbline.operators.candidates import EXHAUSTIVE, SearchStrategy
from ebbline.operators.mapping import (
    NAME,
    TARGET,
    apply_edits_to_master,
    diff_mappings,
    effective_mapping,
    is_non_empty,
    merge_edits,
    find_missing_from_master,
)
from ebbline.operators.master import Merge, build_master, extract_mapping
from ebbline.operators.matching import RULES_VERSION
from ebbline.plans.deliverables import (
    EXPORTED_MAPPING,
    exported_master_path,
    exported_master_digest,
)
from ebbline.plans.loading import QUARANTINE, REJECTED, Loaded
from ebbline.plans.outputs import Outputs
from ebbline.session import run_concurrently, materialize
from ebbline.sources.masters import (
    ABSENT_NAMES,
    MAPPING_TABLE,
    MASTER_TABLE,
    locate_editable_copy,
    get_order_column,
    read_editable_copy,
    read_master,
    write_master,
)
from ebbline.sources.versions import Version, VersionStore

MAX_NAMES_IN_ERROR = 5
# Number of recent master versions to search for reusable matches.
MAX_RECENT_MASTERS = 12


def load_active_master(
    outputs: Outputs, master_path: str | None = None
) -> DataFrame | None:
    """Load the master at ``master_path``, defaulting to the one in the output folder, if any."""
    if master_path is None and outputs.master.latest() is None:
        return None
    return read_master(outputs.spark, master_path or outputs.master.folder)


def load_active_mapping(
    outputs: Outputs, master_path: str | None = None
) -> DataFrame | None:
    """Load the mapping from ``master_path``, or by default from `sync_reviewed_master`, if any."""
    version = (
        VersionStore(outputs.spark, master_path).latest()
        if master_path
        else sync_reviewed_master(outputs)
    )
    if version and MASTER_TABLE in version.tables:
        return read_reviewed_mapping(version)
    return (
        effective_mapping(read_master(outputs.spark, master_path))
        if master_path
        else None
    )


def sync_reviewed_master(outputs: Outputs) -> Version | None:
    """Publish any edits made in the exported workbook, then return the latest master version."""
    return (
        publish_reviewed_master(outputs)
        if _changed_export_digest(outputs)
        else outputs.master.latest()
    )


def read_reviewed_mapping(master_version: Version) -> DataFrame:
    """Read the mapping from a master's editable copy, including the mappings for absent names."""
    entries = read_master(master_version.spark, locate_editable_copy(master_version))
    if ABSENT_NAMES in master_version.tables:
        entries = entries.union(
            master_version.read(ABSENT_NAMES).withColumn("row_order", lit(-(2**63)))
        )
    return effective_mapping(entries)


def publish_master(
    loaded: Loaded,
    outputs: Outputs,
    previous_mapping: DataFrame | None = None,
    merge_mode: Merge = Merge.NOTHING,
    search: SearchStrategy = EXHAUSTIVE,
) -> Version:
    """Build and publish the master, preserving the targets in ``previous_mapping``.

    The version also lists the rejected workbooks and records the number of new names. Names
    already matched by an earlier master in the output folder aren't compared again.
    """
    match_method = f"rules edition {RULES_VERSION}, {search}"
    compatible_versions = (
        v
        for v in outputs.master.published()
        if v.notes.get("matched_by") == match_method
    )
    recent_versions = list(islice(compatible_versions, MAX_RECENT_MASTERS))
    cached_master = (
        _select_best_cached_master(recent_versions, loaded) if recent_versions else None
    )
    master = build_master(
        loaded.revenue,
        previous_mapping,
        merge_mode,
        search=search,
        matched_before=cached_master,
    )
    names = master.select(NAME, "is_new").distinct()
    counts = names.select(
        count("*").alias("names"), count_if("is_new").alias("new_names")
    )
    if (
        recent_versions
        and master.isEmpty()
        and not recent_versions[0].read(MASTER_TABLE).isEmpty()
    ):
        raise InvalidInputError("No revenue was loaded; the master stays as it is.")
    with outputs.master.publishing(matched_by=match_method) as version:
        tasks = [
            lambda: write_master(version, master),
            lambda: version.write(REJECTED, loaded.faults),
            lambda: version.notes.update(counts.first().asDict()),
        ]
        if previous_mapping is not None:
            absent_names = find_missing_from_master(
                previous_mapping.select(NAME, TARGET), master
            )
            tasks.append(lambda: version.write(ABSENT_NAMES, absent_names))
        run_concurrently(outputs.spark, tasks)
    return version


def import_master(master: DataFrame, outputs: Outputs) -> Version:
    """Publish an external master to the output folder, where it can be edited and loaded."""
    with outputs.master.publishing() as version:
        write_master(version, _sort_master(master))
    return version


def publish_reviewed_master(
    outputs: Outputs, edits: DataFrame | None = None
) -> Version:
    """Publish a new version of the latest master with reviewers' edits applied.

    Both the CSV copy and the exported workbook may be edited, but conflicting edits to one name
    raise an error. The ``edits`` log is applied last: each name's latest edit updates all its rows.
    """
    current = outputs.master.current()
    master = read_editable_copy(current)
    absent_names = (
        current.read(ABSENT_NAMES)
        if ABSENT_NAMES in current.tables
        else master.limit(0)
    )
    with outputs.master.publishing() as version:
        if digest := _changed_export_digest(outputs):
            export = outputs.workbooks.current()
            workbook_mapping = effective_mapping(
                read_master(outputs.spark, exported_master_path(export))
            )
            version.write(EXPORTED_MAPPING, workbook_mapping)
            version.notes["export_digest"] = digest
            snapshots = [
                v.read(EXPORTED_MAPPING)
                for v in (_last_synced_version(outputs, export), version)
            ]
            workbook_edits = materialize(diff_mappings(*snapshots))
            _raise_on_conflicting_edits(workbook_edits, current)
            absent_names = merge_edits(
                absent_names, find_missing_from_master(workbook_edits, master)
            )
            master = apply_edits_to_master(master, workbook_edits)
        if edits is not None:
            absent_names = apply_edits_to_master(
                absent_names.select(NAME, TARGET), edits
            )
            master = apply_edits_to_master(master, edits)
        write_master(version, _sort_master(master))
        version.write(ABSENT_NAMES, absent_names.select(NAME, TARGET))
    return version


def store_mapping(mapping: DataFrame, outputs: Outputs) -> Version:
    """Publish a mapping with one row per name as the base table for `merge_mapping_edits`."""
    with outputs.mapping.publishing() as version:
        version.write(MAPPING_TABLE, mapping.select(NAME, TARGET))
    return version


def merge_mapping_edits(edits: DataFrame, outputs: Outputs) -> Version:
    """Merge ``edits`` into the stored mapping and publish it, quarantining edits without a name."""
    merged = merge_edits(outputs.mapping.current().read(MAPPING_TABLE), edits)
    with outputs.mapping.publishing() as version:
        version.write_all(
            {MAPPING_TABLE: merged, QUARANTINE: edits.filter(~is_non_empty(NAME))}
        )
    return version


def _select_best_cached_master(
    recent_versions: list[Version], loaded: Loaded
) -> DataFrame:
    """Return the latest or the largest recent master, whichever is missing fewer loaded names.

    After rejected uploads, the latest master lacks names whose matches an older one still has.
    """
    largest = max(recent_versions, key=lambda version: version.notes["names"])
    if largest is recent_versions[0]:
        return largest.read(MASTER_TABLE)
    names = materialize(loaded.revenue.select(col("customer").alias(NAME)).distinct())
    masters = [version.read(MASTER_TABLE) for version in (recent_versions[0], largest)]
    return min(
        masters, key=lambda master: find_missing_from_master(names, master).count()
    )


def _sort_master(master: DataFrame) -> DataFrame:
    return materialize(master.orderBy(get_order_column(master)))


def _changed_export_digest(outputs: Outputs) -> str | None:
    """Return the latest exported master's digest if it changed since the last sync, else None."""
    export = outputs.workbooks.latest()
    if export is None or "master" not in export.notes:
        return None
    digest = exported_master_digest(export)
    return (
        None
        if digest == _last_synced_version(outputs, export).notes["export_digest"]
        else digest
    )


def _last_synced_version(outputs: Outputs, export: Version) -> Version:
    """Return the latest master version that synced this export's edits, or else the export itself."""
    newer_versions = takewhile(
        lambda v: v.number > export.notes["master"], outputs.master.published()
    )
    return next(
        (version for version in newer_versions if EXPORTED_MAPPING in version.tables),
        export,
    )


def _raise_on_conflicting_edits(
    workbook_edits: DataFrame, master_version: Version
) -> None:
    csv_mapping = effective_mapping(
        read_master(master_version.spark, locate_editable_copy(master_version))
    )
    csv_edits = diff_mappings(
        extract_mapping(master_version.read(MASTER_TABLE)), csv_mapping
    )
    edit_counts = workbook_edits.union(csv_edits).distinct().groupBy(NAME).count()
    if (
        conflicts := edit_counts.filter("count > 1")
        .orderBy(NAME)
        .take(MAX_NAMES_IN_ERROR)
    ):
        names = ", ".join(row[NAME] for row in conflicts)
        raise InvalidInputError(
            f"The master's CSV copy and its workbook disagree on {names}"
        )
