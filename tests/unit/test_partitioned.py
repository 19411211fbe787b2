from functools import partial

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from caseload import schemas
from caseload.operators.joins import lookup_join
from caseload.operators.versions import newest_rows
from caseload.sinks import partitioned
from caseload.sinks.buffered import BufferedTable
from caseload.sinks.partitioned import PartitionedTable
from tests.support import Stop, to_multiset, list_data_files, make_df, inject_failure

SCHEMA = schemas.columns(part=schemas.STRING, key=schemas.STRING, version=schemas.INT)
STORED_ROWS = [("01", "a", 1), ("01", None, 1), ("x/y: z", "b", 1), (None, "c", 1)]


@pytest.fixture
def stored(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    assert table.read().isEmpty()
    table.overwrite(make_df(spark, SCHEMA, STORED_ROWS))
    return table


def merge(table: PartitionedTable, changes: list) -> list:
    changes_df = make_df(table.spark, SCHEMA, changes)
    return table.merge(
        changes_df, ["key"], lambda df, keys: newest_rows(df, keys, ["version"])
    )


def test_partition_values_round_trip(stored):
    assert to_multiset(stored.read()) == to_multiset(STORED_ROWS)
    assert to_multiset(stored.read(["x/y: z", None])) == to_multiset(STORED_ROWS[2:])
    assert len(stored.read(["01"]).inputFiles()) == len(
        list_data_files(stored.path)["part=01"]
    )
    assert stored.read(["absent"]).isEmpty()


def test_overwrite_clears_target_partitions_without_new_rows(spark, stored):
    df = make_df(spark, SCHEMA, [("01", "new", 2)])
    stored.overwrite_partitions(df, covering=["01", "x/y: z", "absent"])
    assert to_multiset(stored.read()) == to_multiset([("01", "new", 2), (None, "c", 1)])


def test_merge_preserves_unchanged_rows_and_other_partitions(stored):
    before = list_data_files(stored.path)
    assert merge(stored, [("01", None, 3), ("01", None, 2), ("01", "a", 0)]) == ["01"]
    after = list_data_files(stored.path)
    assert [name for name in before if before[name] != after[name]] == ["part=01"]
    assert to_multiset(stored.read()) == to_multiset(
        [("01", "a", 1), ("01", None, 3), *STORED_ROWS[2:]]
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_merge_gives_same_result_with_and_without_shuffle(
    stored, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    merge(
        stored, [("01", None, 2), ("01", "a", 0), ("01", "new", 1), (None, "c", 5)] * 2
    )
    assert to_multiset(stored.read()) == to_multiset(
        [
            ("01", "a", 1),
            ("01", None, 2),
            ("01", "new", 1),
            ("x/y: z", "b", 1),
            (None, "c", 5),
        ]
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "hashes_collide"), [("-1", False), ("16", False), ("10m", True)]
)
def test_revise_preserves_unaffected_duplicates_and_null_keys(
    spark, stored, settings, monkeypatch, broadcast_limit, hashes_collide
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda *keys: pmod(F.hash(*keys), 2).cast("bigint")
        )
    keys = ["part", "key"]
    unchanged = [
        ("01", "b", 1),
        ("02", None, 1),
        ("x/y: z", "", 1),
        (None, "c", None),
    ] * 2
    outdated = [("01", None, 1), ("02", "a", 1), (None, None, 1)] * 2
    inserted = [("01", "c", 2), ("01", "d", 2), ("x/y: z", None, 2), ("new", "a", 2)]
    changes = [
        ("01", None, 2),
        ("02", "a", None),
        (None, None, 2),
        *inserted,
        ("02", "a", None),
    ]

    def upsert(existing_df, changes_df):
        return lookup_join(
            existing_df, changes_df.select(keys), keys, "anti", nulls_match=True
        ).unionByName(changes_df)

    stored.overwrite(make_df(spark, SCHEMA, unchanged + outdated))
    assert stored.revise(make_df(spark, SCHEMA, []), keys, upsert) == []
    stored.revise(make_df(spark, SCHEMA, changes), keys, upsert)
    assert to_multiset(stored.read()) == to_multiset(unchanged + changes)
    assert spark.read.parquet(stored.path, mergeSchema=True).columns == [
        "key",
        "version",
        "part",
    ]


def test_merge_into_null_partition(stored):
    merge(stored, [(None, "d", 1)])
    assert to_multiset(stored.read()) == to_multiset([*STORED_ROWS, (None, "d", 1)])


def test_crash_during_partition_swap_loses_no_data(stored, tmp_path, monkeypatch):
    inject_failure(monkeypatch, PartitionedTable, "_publish")
    with pytest.raises(Stop):
        merge(stored, [("01", "a", 2)])
    # Simulate the worst case: the old partition is removed before its replacement is published.
    (tmp_path / "table/part=01").rename(tmp_path / "lost")

    merge(stored, [("01", "a", 2)])
    merge(stored, [("01", "a", 3)])
    stored.recover()
    assert to_multiset(stored.read()) == to_multiset([("01", "a", 3), *STORED_ROWS[1:]])


@pytest.mark.parametrize("rename_no", [1, 2, 3, 4, 5])
def test_recovery_completes_merge_interrupted_at_any_rename(
    stored, monkeypatch, rename_no
):
    inject_failure(monkeypatch, partitioned.storage, "rename", rename_no)
    with pytest.raises(Stop):
        merge(stored, [("01", "a", 2), (None, "c", 2)])
    restarted = PartitionedTable(stored.spark, stored.path, SCHEMA, ["part"])
    restarted.recover()
    assert to_multiset(restarted.read()) == to_multiset(
        [("01", "a", 2), *STORED_ROWS[1:3], (None, "c", 2)]
    )


def test_staged_files_are_published_without_rewriting(stored, monkeypatch):
    original_publish = PartitionedTable._publish
    staged_files = {}

    def publish_spy(table, staging_dir):
        staged_files.update(list_data_files(staging_dir))
        return original_publish(table, staging_dir)

    monkeypatch.setattr(PartitionedTable, "_publish", publish_spy)
    merge(stored, [("01", "a", 2)])
    assert staged_files == {"part=01": list_data_files(stored.path)["part=01"]}


def test_writer_deletes_only_partitions_it_published(stored, tmp_path):
    preexisting_files = list_data_files(stored.path)["part=01"]
    for version in (2, 3, 4):
        merge(stored, [("01", "a", version)])
    (backup_dir,) = (tmp_path / "table/_replaced").iterdir()
    assert list_data_files(backup_dir) == {"part=01": preexisting_files}


def test_rewrite_can_empty_partition(stored):
    stored.rewrite(["01"], lambda df: df.limit(0))
    assert (
        to_multiset(stored.read()) == to_multiset(STORED_ROWS[2:])
        and stored.read(["01"]).isEmpty()
    )


def update_version_in_files(table: PartitionedTable, version: int) -> None:
    observation = Observation()
    needs_update = col("version") == version
    partitions = {
        row.part
        for row in table.noting_files(
            table.read().where(needs_update), observation
        ).collect()
    }
    new_version = col("version") + needs_update.cast("int")
    table.rewrite(
        partitions,
        lambda df: df.withColumn("version", new_version),
        observation.get["files"],
    )


@pytest.mark.parametrize("rename_no", [1, 2, 3, 4, 5])
def test_recovery_completes_interrupted_file_swap(stored, monkeypatch, rename_no):
    merge(stored, [("x/y: z", None, 2), (None, "d", 2)])
    inject_failure(monkeypatch, partitioned.storage, "rename", rename_no)
    with pytest.raises(Stop):
        update_version_in_files(stored, version=2)
    restarted = PartitionedTable(stored.spark, stored.path, SCHEMA, ["part"])
    restarted.recover()
    assert to_multiset(restarted.read()) == to_multiset(
        [*STORED_ROWS, ("x/y: z", None, 3), (None, "d", 3)]
    )


def test_writer_does_not_take_ownership_of_files_skipped_by_rewrite(
    spark, stored, tmp_path
):
    merge(stored, [("01", "a", 2)])
    preexisting_files = list_data_files(stored.path)["part=01"]
    other_writer = PartitionedTable(spark, stored.path, SCHEMA, ["part"])
    update_version_in_files(other_writer, version=2)
    merge(other_writer, [("01", "a", 4)])
    assert set(preexisting_files) <= {
        file.name for file in (tmp_path / "table/_replaced").rglob("*")
    }


def test_batches_are_flushed_when_ring_buffer_is_full(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    buffered = BufferedTable(
        table, ["key"], partial(newest_rows, order=["version"]), slots=2
    )
    for batch_id, expected_count in ((0, 0), (1, 3), (1, 3), (2, 3)):
        batch = [("p", f"own {batch_id}", 0), ("p", "shared", batch_id % 2)]
        buffered.add(make_df(spark, SCHEMA, batch), batch_id)
        assert table.read().count() == expected_count
    per_batch_rows = [("p", f"own {batch_id}", 0) for batch_id in range(3)]
    assert to_multiset(buffered.read()) == to_multiset(
        [*per_batch_rows, ("p", "shared", 1)]
    )


def test_incomplete_writes_are_never_published(stored, monkeypatch):
    inject_failure(monkeypatch, partitioned.storage, "touch")
    with pytest.raises(Stop):
        merge(stored, [("01", "a", 2)])
    stored.recover()
    assert to_multiset(stored.read()) == to_multiset(STORED_ROWS)


def test_crash_after_intermediate_write_loses_no_data(stored, monkeypatch):
    inject_failure(monkeypatch, PartitionedTable, "clustered")
    with pytest.raises(Stop):
        merge(stored, [("01", "a", 2)])
    stored.recover()
    assert to_multiset(stored.read()) == to_multiset(STORED_ROWS)


def test_exceeding_max_partitions_raises(stored, monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_PARTITIONS", 2)
    with pytest.raises(ValueError, match="partitions"):
        merge(stored, STORED_ROWS)
