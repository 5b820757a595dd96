"""Tests for version publishing and incrementally stored tables."""

import random
from contextlib import suppress

import pytest

from ebbline.errors import MissingInputError
from ebbline.schemas import LONG, table
from ebbline.sources.files import Location
from ebbline.sources.increments import AppendOnlyTable, KeyedTable
from ebbline.sources.versions import VersionStore
from tests.support import create_df, collect_sorted_rows

ENTRY_SCHEMA = table(key=LONG, value=LONG)


@pytest.fixture
def versions(spark, tmp_path):
    return VersionStore(spark, str(tmp_path / "with space" / "output"))


def test_readers_see_only_committed_versions(spark, versions):
    with pytest.raises(MissingInputError, match="Nothing has been published"):
        versions.current()
    with versions.publishing(author="first") as version:
        version.write("rows", spark.range(1))
        assert versions.latest() is None
    with suppress(InterruptedError), versions.publishing() as version:
        version.write("rows", spark.range(2))
        raise InterruptedError
    assert versions.current().notes == {"author": "first"}
    with versions.publishing() as version:
        version.write("rows", spark.range(3))
    assert [version.read("rows").count() for version in versions.published()] == [3, 1]


def test_uncommitted_appends_are_not_visible(spark, versions):
    log = AppendOnlyTable(versions, "log", ENTRY_SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    for key in range(3):
        with suppress(InterruptedError), versions.publishing() as version:
            log.append(version, create_df(spark, [(key, 0)], ENTRY_SCHEMA))
            if key == 1:
                raise InterruptedError
    assert collect_sorted_rows(log.read()) == [(0, 0), (2, 0)]


def test_file_lookups_per_append_stay_constant_as_versions_accumulate(
    spark, versions, monkeypatch
):
    log = AppendOnlyTable(versions, "log", ENTRY_SCHEMA, parts_per_merge=3)
    lookup_counts = []
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    for key in range(11):
        exists_calls.clear()
        with versions.publishing() as version:
            log.append(version, create_df(spark, [(key, 0)], ENTRY_SCHEMA))
        lookup_counts.append(len(exists_calls))
        if key == 1:
            monkeypatch.delattr(Location, "names")
    assert len(set(lookup_counts[2:])) == 1
    assert [part.spans for part in version.notes["log_parts"]] == [9, 1, 1]
    assert collect_sorted_rows(log.read()) == [(key, 0) for key in range(11)]


def test_reader_sees_versions_published_by_another_instance(spark, versions):
    writer = VersionStore(spark, versions.folder)
    for version_number in (1, 3, 5):
        for _ in range(2):
            with writer.publishing():
                assert (versions.latest() is None) == (writer.latest() is None)
        assert versions.current().number == version_number + 1


def test_keyed_table_upserts_match_dict_updates_across_snapshots(spark, versions):
    rng, expected, states = random.Random(8), {}, []
    keyed_table = KeyedTable(
        versions, "entries", ENTRY_SCHEMA, ["key"], changes_per_snapshot=3
    )
    for _ in range(8):
        changes = {rng.randrange(9): rng.choice([None, 1, 2, 3]) for _ in range(4)}
        with versions.publishing() as version:
            keyed_table.upsert(
                version, create_df(spark, list(changes.items()), ENTRY_SCHEMA)
            )
        expected = expected | changes
        states.append((version, expected))
    assert [version.number for version, _ in states if "entries" in version.tables] == [
        3,
        6,
    ]
    for version, state in states:
        assert collect_sorted_rows(keyed_table.read(version)) == sorted(state.items())
    earlier_version, state = states[1]
    assert (
        state | dict(collect_sorted_rows(keyed_table.changes_since(earlier_version)))
        == expected
    )
    assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())
