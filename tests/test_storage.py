from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import SimulatedJobFailure, assert_same_rows
from tradeloom import Book, Warehouse
from tradeloom.plans.stages import run_stages
from tradeloom.session import run_concurrently
from tradeloom.sources import warehouse as warehouses
from tradeloom.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_dir,
)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.change() as txn:
        txn.append("numbers", spark.range(2))
        txn.append("numbers", spark.range(1))
    with warehouse.change() as txn:
        txn.replace(
            "numbers",
            txn.read("numbers").selectExpr("id + 10 AS id", "id AS before"),
            ["id"],
        )
    reopened = Warehouse(spark, str(tmp_path))
    assert_same_rows(reopened.read("numbers"), [(10,), (10,), (11,)])
    assert reopened.snapshot().read("numbers", audit=True).columns == ["id", "before"]


def test_failed_transaction_leaves_tables_unchanged(spark):
    warehouse = Warehouse(spark)
    with warehouse.change() as txn:
        txn.replace("old", spark.range(1))
    with pytest.raises(SimulatedJobFailure), warehouse.change() as txn:
        txn.append("old", spark.range(5))
        txn.replace("new", spark.range(5))
        raise SimulatedJobFailure
    assert (
        list(warehouse.snapshot().tables) == ["old"]
        and warehouse.read("old").count() == 1
    )
    assert [path.split("/")[-2] for path in warehouse.obsolete_folders()] == [
        "new",
        "old",
    ]


def test_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), Warehouse(
        spark, str(tmp_path)
    ).change() as slow_txn:
        slow_txn.notes["writer"] = "slow"
        with Warehouse(spark, str(tmp_path)).change() as fast_txn:
            fast_txn.notes["writer"] = "fast"
    assert Warehouse(spark, str(tmp_path)).snapshot().notes == {"writer": "fast"}


def test_appends_enforce_schema_and_can_be_compacted(spark):
    df = spark.range(6).selectExpr("int(id % 2) AS half", "id")
    with Warehouse(spark).change() as txn:
        for batch_df in (df, df.limit(0), df):
            txn.append("halves", batch_df, partition_by="half")
        with pytest.raises(ValueError, match="columns"):
            txn.append(
                "halves", df.selectExpr("half", "string(id) AS id"), partition_by="half"
            )
        txn.compact("halves")
    assert len(txn.parts("halves")) == 1
    assert_same_rows(txn.read("halves"), df.union(df))


def test_table_is_initialized_from_book_only_once(spark, sample_book):
    book = Book(spark, sample_book)
    warehouse = Warehouse(spark).start_from(book, "entity_master")
    with warehouse.change() as txn:
        txn.replace("entity_master", txn.read("entity_master").limit(1))
    assert (
        warehouse.start_from(book, "entity_master").read("entity_master").count()
        == 1
        < book.master.count()
    )


def test_resumes_only_incomplete_run_with_same_inputs(spark):
    warehouse = Warehouse(spark)

    def run_pipeline(inputs, fail_at=None):
        completed_stages = []

        def run_stage(name):
            if name == fail_at:
                raise SimulatedJobFailure
            completed_stages.append(name)

        with suppress(SimulatedJobFailure):
            run_stages(
                warehouse,
                {name: lambda _, name=name: run_stage(name) for name in "abc"},
                inputs,
            )
        return "".join(completed_stages)

    assert run_pipeline("first", fail_at="b") == "a"
    assert run_pipeline("first") == "bc"
    assert run_pipeline("first", fail_at="c") == "ab"
    assert run_pipeline("changed") == "abc"


def test_scratch_scope_releases_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "outer")
    with scratch_scope():
        [inner_df] = run_concurrently(
            spark, lambda: materialize(spark.range(1), "inner")
        )
        files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
        release(materialize(spark.range(1), "released early"))
    assert files and not any(file.exists() for file in files) and outer_df.count() == 1
    with pytest.raises(KeyError):
        release(spark.read.parquet(*outer_df.inputFiles()))


def test_append_batch_uses_tiered_compaction(spark, monkeypatch):
    monkeypatch.setattr(warehouses, "PARTS_PER_MERGE", 2)
    with Warehouse(spark).change() as txn:
        for batch_id in range(1, 10):
            txn.append_batch("numbers", spark.range(batch_id, batch_id + 1))
            assert len(txn.parts("numbers")) == batch_id.bit_count()
    assert_same_rows(txn.read("numbers"), spark.range(1, 10))
