"""Output table writes are atomic and idempotent, and never delete data they did not create."""

from collections import Counter
from pathlib import Path

import pytest

from tests.support import table, collect_sorted_tuples
from tickwright.sources.folders import RETIRED_PREFIX, Folder
from tickwright.sources.stores import AppendTable, UpsertTable, VersionedStore

SCHEMA = "key string, value bigint"


def make_note_writer(text):
    def write(path):
        Path(path).mkdir(parents=True)
        Path(path, "note").write_text(text)

    return write


def read_notes(store):
    return [Path(version.path, "note").read_text() for version in store.all()]


def test_version_is_not_visible_until_write_completes(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.publish(make_note_writer("old"))

    def write_then_fail(path):
        make_note_writer("half")(path)
        assert read_notes(store) == ["old"]
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        store.publish(write_then_fail)
    assert read_notes(store) == ["old"]
    assert len(list(tmp_path.iterdir())) == 1


def test_only_versions_written_by_this_run_are_removed(spark, tmp_path):
    make_note_writer("earlier run")(tmp_path / "version=000000000000_before")
    store = VersionedStore(spark, str(tmp_path), keep=2)
    for text in "abcd":
        store.publish(make_note_writer(text))
    assert read_notes(store) == ["earlier run", "c", "d"]

    for version in store.all()[:2]:
        store.retire(version)
    assert read_notes(store) == ["d"]
    assert [
        retired_note.read_text()
        for retired_note in tmp_path.glob(f"{RETIRED_PREFIX}*/note")
    ] == ["earlier run"]


def test_preexisting_folder_is_never_removed(spark, tmp_path):
    existing_folder = Folder(spark, str(tmp_path))
    assert not existing_folder.publish(make_note_writer("new"))
    with pytest.raises(OSError):
        existing_folder.create_temporary()
    existing_folder.discard()
    assert tmp_path.exists()


def test_append_is_idempotent_per_tag(spark, folder):
    append_table = AppendTable(spark, folder, SCHEMA)
    assert append_table.read().isEmpty()
    assert [
        append_table.append(table(spark, SCHEMA, [(tag, 1)]), tag) for tag in "aba"
    ] == [True, True, False]
    assert (
        collect_sorted_tuples(append_table.read())
        == collect_sorted_tuples(spark.read.parquet(folder), "key", "value")
        == [("a", 1), ("b", 1)]
    )


def test_upsert_keeps_latest_row_across_compactions_and_retries(spark, tmp_path):
    def open_table():
        return UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], merge_after=2)

    upsert_table, expected = open_table(), {}
    for step, keys in enumerate(["ab", "bc", "a", "", "cd", "a", "e"]):
        assert upsert_table.add(
            table(spark, SCHEMA, [(key, step) for key in keys]), f"step-{step}"
        )
        assert not open_table().add(table(spark, SCHEMA, [("a", -1)]), f"step-{step}")
        expected |= dict.fromkeys(keys, step)
        assert collect_sorted_tuples(open_table().read()) == sorted(expected.items())
    assert max(Counter(part.stem for part in tmp_path.glob("*/part=*")).values()) <= 2
    assert collect_sorted_tuples(
        upsert_table.rows_for(table(spark, "key string", zip("aaz")))
    ) == [("a", 5)]
