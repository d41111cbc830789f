"""Tests for Parquet upserts: conflict resolution, idempotency, incomplete commits and compaction."""

import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from ordermill.sinks import commit_log
from ordermill.sinks.keyed_table import KeyedTable
from ordermill.storage import list_names
from tests.support.builders import create_df
from tests.support.compare import rows_of

SCHEMA = "k string, version int, v string"


@pytest.fixture
def open_table(spark, tmp_path):
    def make_table(schema=SCHEMA, **options):
        return KeyedTable(
            spark,
            str(tmp_path / "odd, name"),
            StructType.fromDDL(schema),
            ["k"],
            **options,
        )

    return make_table


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, f"{SCHEMA}, tombstone boolean")


def test_new_table_is_empty(open_table):
    assert rows_of(open_table().read()) == []


def test_latest_upsert_replaces_entire_row(open_table, rows):
    table = open_table()
    table.upsert(rows(("a", 2, "old"), ("b", 1, "kept")))
    table.upsert(rows(("a", 1, None)))
    assert rows_of(table.read()) == [("a", 1, None), ("b", 1, "kept")]


def test_highest_version_wins_and_upserts_override_seed(open_table, rows, tmp_path):
    seed_path = str(tmp_path / "seed")
    rows(*((key, None, "seed") for key in "abc")).select("k", "v").write.parquet(
        seed_path
    )
    table = open_table(version=["version"], seed=seed_path)
    table.upsert(rows(("a", 2, "new"), ("b", None, "unversioned")))
    table.upsert(rows(("a", 1, "late")))
    expected = [("a", 2, "new"), ("b", None, "unversioned"), ("c", None, "seed")]
    assert rows_of(table.read()) == expected
    assert rows_of(table.read(only=lambda df: df.filter("k > 'a'"))) == expected[1:]


def test_upsert_with_replayed_token_is_idempotent_after_compaction(open_table, rows):
    table = open_table()
    for token, value in (("first", "1"), ("second", "2"), ("third", "3")):
        table.upsert(rows(("a", 1, value)), token)
    table.compact()
    open_table().upsert(rows(("a", 1, "2")), "second")
    assert rows_of(table.read(["v"])) == [("3",)]


def test_incomplete_commit_is_ignored_and_rewritten_on_retry(open_table, rows):
    open_table().upsert(rows(("a", 1, "whole")))
    incomplete_commit = open_table().upsert(rows(("a", 1, "half")), "batch")
    Path(incomplete_commit.path, "_SUCCESS").unlink()
    table = open_table()
    assert rows_of(table.read(["v"])) == [("whole",)]
    table.upsert(rows(("a", 1, "redone")), "batch")
    assert rows_of(table.read(["v"])) == [("redone",)]
    assert table.log.superseded() == [incomplete_commit.path]


def test_tombstone_suppresses_older_versions_after_compaction(open_table, rows):
    table = open_table(version=["version"])
    table.upsert(rows(("a", 5, None, True), ("b", 5, None, True)))
    table.compact()
    table.upsert(rows(("a", 4, "older"), ("b", 6, "newer")))
    assert rows_of(table.read()) == [("b", 6, "newer")]


def test_row_overrides_tombstone_in_same_commit(open_table, rows):
    table = open_table()
    table.upsert(rows(("a1", 1, "x"), ("a2", 1, "x"), ("b1", 1, "x")))
    table.upsert(
        rows(("a1", None, None, True), ("a2", None, None, True), ("a2", 1, "y"))
    )
    assert rows_of(table.read(["k", "v"])) == [("a2", "y"), ("b1", "x")]


def test_added_column_is_null_in_existing_rows(spark, open_table, rows):
    open_table().upsert(rows(("a", 1, "x")))
    evolved_table = open_table(f"{SCHEMA}, added string")
    evolved_table.upsert(
        create_df(spark, [("b", 1, "y", "z")], f"{SCHEMA}, added string")
    )
    assert rows_of(evolved_table.read(["k", "added"])) == [("a", None), ("b", "z")]
    assert rows_of(open_table().read()) == [("a", 1, "x"), ("b", 1, "y")]


def test_compaction_preserves_data_and_skips_large_merge_commits(open_table, rows):
    rng = random.Random(1)
    table = open_table(version=["version"])
    expected = {}
    live_counts = []
    for i in range(14):
        row = (rng.choice("abc"), rng.randrange(4), str(i))
        expected[row[0]] = max(
            row, expected.get(row[0], row), key=lambda candidate: candidate[1]
        )
        table.upsert(rows(row))
        table.compact(after=2)
        live_counts.append(len(table.log.live()))
    assert rows_of(table.read()) == sorted(expected.values())
    assert 2 < max(live_counts) <= 4


def test_commits_are_read_across_nested_log_directories(open_table, rows, monkeypatch):
    monkeypatch.setattr(commit_log, "FAN_OUT", 2)
    table = open_table()
    for i in range(7):
        table.upsert(rows(("a", i, "x"), (str(i), i, "x")))
        table.compact(after=4)
    assert rows_of(open_table().read(["k", "version"])) == [
        *((str(i), i) for i in range(7)),
        ("a", 6),
    ]


def test_directory_listings_stay_bounded_for_long_commit_history(
    open_table, rows, monkeypatch
):
    table, listed = open_table(), []
    for i in range(3_000):
        suffix = "merge-0" if i == 2_990 else f"delta-batch{i}"
        commit_dir = Path(
            table.log.path, f"rack=0/shelf={i // 100}/commit={i:010}-{suffix}"
        )
        commit_dir.mkdir(parents=True)
        (commit_dir / "_SUCCESS").touch()
    monkeypatch.setattr(
        commit_log,
        "list_names",
        lambda *args: listed.extend(names := list_names(*args)) or names,
    )
    assert [commit.number for commit in table.log.live()] == list(range(2_990, 3_000))
    assert (
        table.upsert(rows(), "batch2999").number == 2_999
        and table.upsert(rows(), "new").number == 3_000
    )
    assert {name[:15] for name in listed if name.startswith("commit")} == {
        "commit=00000029"
    }


def test_upsert_overrides_base_regardless_of_base_size(open_table, rows, request):
    table = open_table(version=["version"])
    table.replace_all(rows(("a", 9, "base")))
    table.upsert(rows(("a", 1, "upserted")))
    assert rows_of(table.read(["v"])) == [("upserted",)]
    request.getfixturevalue("as_if_large")
    assert rows_of(table.read(["v"])) == [("upserted",)]
