"""Tests for the table store and the shared checkpoint directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from reeltally import InputError
from reeltally.plans.concurrency import run_concurrently
from reeltally.plans.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_checkpoint_dir,
)
from reeltally.sinks.batches import Journal, add_to_totals
from tests.support import list_data_files


def test_store_does_not_overwrite_unmanaged_directory(spark, store):
    unmanaged_file = Path(store.path("users")) / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("somebody else's")

    for table in ("users", "users/batch=0"):
        with pytest.raises(InputError, match="not written by this library"):
            store.replace(table, spark.range(1))

    assert unmanaged_file.read_text() == "somebody else's"


def test_new_table_supports_concurrent_partition_writes(spark, store):
    writes = [
        partial(store.replace, f"numbers/part={part}", spark.range(1))
        for part in range(12)
    ]

    run_concurrently(spark, *writes)

    assert store.read("numbers", "id bigint").count() == 12


def test_rebuild_clears_partitions_without_new_rows(spark, store):
    store.replace("numbers", spark.range(3).selectExpr("id", "id AS part"), ["part"])

    replacement_df = spark.sql("SELECT 10L AS id, 0L AS part")
    store.rebuild_partitions("numbers", replacement_df, ["part=0", "part=1", "part=7"])

    assert sorted(store.read("numbers", replacement_df.schema).collect()) == [
        (2, 2),
        (10, 0),
    ]


def test_add_to_totals_raises_when_previous_batch_is_missing(spark, store):
    with pytest.raises(FileNotFoundError, match="batch=1"):
        add_to_totals(
            store, "totals", 2, spark.sql("SELECT 1 AS day, 1 AS views"), ["day"]
        )


def test_journal_reads_many_batches_from_few_compacted_files(spark, store):
    def sum_amounts(df):
        return df.groupBy("part").sum("amount").toDF("part", "amount")

    journal = Journal(
        store, "amounts", "amount bigint, part bigint", "part", sum_amounts
    )
    for batch_id in range(30):
        files_before = list_data_files(store.root)
        journal.record(
            batch_id, spark.sql(f"SELECT 1L AS amount, {batch_id % 2}L AS part")
        )

    even_batches_df = journal.read(["part=0"])
    assert sum_amounts(even_batches_df).collect() == [(0, 15)]
    assert len(even_batches_df.inputFiles()) == even_batches_df.count() == 5
    assert len(list_data_files(store.root) - files_before) == 1
    assert sorted(sum_amounts(journal.read(since=3, before=22)).collect()) == [
        (0, 9),
        (1, 10),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")

    assert materialized_df.count() == 3
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession, since tests cannot start a real one on a cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_read_from_session_config():
    session = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"})

    assert get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = make_stub_session("local[8]", {})

    assert Path(get_checkpoint_dir(session).removeprefix("file://")).is_dir()
    assert session.sparkContext.getCheckpointDir() is None
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
