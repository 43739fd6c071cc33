"""Test table storage, upserts, and scratch directories."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docklane.operators.checks import NotNull, enforce_checks
from docklane.plans.reload import failing_at_the_end
from docklane.session import setting
from docklane.storage.scratch import Scratch, materialize, shared_folder
from docklane.storage.table import Layout, Table
from docklane.storage.upsert import upsert, upsert_across_partitions
from tests.comparison import values
from tests.made_up import list_data_files, make_df
from tests.stopping import SimulatedCrash, run_with_crashes, stop_after_write
from tests.watching import capture_write_plans

SCHEMA = "key string, version int, day date"
MON, TUE, WED = (date(2026, 5, day) for day in (18, 19, 20))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    df = make_df(
        spark, SCHEMA, [("b", 1, MON), ("c", 1, TUE), ("d", 1, WED), ("a", 1, MON)]
    )
    return Table(
        spark, str(tmp_path / "table"), Layout(SCHEMA, ("day",), ("key",))
    ).replace(df)


def list_partition_files(table: Table, day: date) -> set[str]:
    return list_data_files(f"{table.path}/day={day}")


def test_small_partition_is_written_as_one_sorted_file(table):
    [file] = list_partition_files(table, MON)
    assert pq.read_table(f"{table.path}/day={MON}/{file}")["key"].to_pylist() == [
        "a",
        "b",
    ]


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    df = spark.range(40_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("key"),
        F.lit(1).alias("version"),
        F.when(F.col("id") > 0, MON).otherwise(TUE).alias("day"),
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k"):
        table.replace(df)
    assert len(list_partition_files(table, MON)) > 2
    assert table.read().count() == 40_000


def test_replace_removes_stale_partitions_even_in_dynamic_overwrite_mode(spark, table):
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        table.replace(make_df(spark, SCHEMA, [("e", 2, TUE)]))
    assert values(table.read()) == [("e", 2, TUE)]


def test_replace_days_clears_target_partitions_without_rows_and_preserves_others(
    spark, table
):
    wednesday_files = list_partition_files(table, WED)
    table.replace_days([MON, TUE], make_df(spark, SCHEMA, [("e", 2, TUE)]))
    assert values(table.read()) == [("d", 1, WED), ("e", 2, TUE)]
    assert values(table.read([MON, WED]), "key") == ["d"]
    assert list_partition_files(table, WED) == wednesday_files


def test_failed_check_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="not_null failed for column key"):
        table.replace(enforce_checks(table.read().replace("a", None), [NotNull("key")]))
    assert values(table.read(), "key") == ["a", "b", "c", "d"]


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_replace_is_atomic_on_failure(spark, tmp_path, partition_by):
    old_rows = [("a", 1, MON), ("b", 1, TUE)]
    new_rows = [("c", 2, WED)]
    table = Table(spark, str(tmp_path / "table"), Layout(SCHEMA, partition_by))
    table.replace(make_df(spark, SCHEMA, old_rows))
    with pytest.raises(Exception, match="Failure drill"):
        table.replace(failing_at_the_end(make_df(spark, SCHEMA, new_rows)))
    assert values(table.read()) == old_rows

    with pytest.raises(SimulatedCrash), stop_after_write(2):
        table.replace(make_df(spark, SCHEMA, new_rows))
    # An overwrite clears the directory before its final stage; simulate a crash at that point.
    shutil.rmtree(table.path)
    assert table.is_built() and values(table.read()) == new_rows
    table.append(make_df(spark, SCHEMA, old_rows[:1]))
    assert values(spark.read.parquet(table.path)) == old_rows[:1] + new_rows


def test_empty_partition_directory_is_deleted_only_by_run_that_created_table(
    spark, table
):
    table.replace_days([MON], make_df(spark, SCHEMA, []))
    Table(spark, table.path, table.layout).replace_days(
        [TUE], make_df(spark, SCHEMA, [])
    )
    assert values(table.read(), "day") == [WED]
    assert {path.name for path in Path(table.path).glob("day=*")} == {
        f"day={TUE}",
        f"day={WED}",
    }


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, table):
    for _ in range(4):
        table.append(make_df(spark, SCHEMA, [("a", 1, MON), (None, None, MON)] * 20))
    rows, before = values(table.read()), table.files()
    assert table.compact(target_bytes=before[MON].size_bytes // 3 + 1) == {MON}
    assert 1 < table.files()[MON].count <= 3

    run_with_crashes(table.compact)
    after = table.files()
    assert after[MON].count == 1 and values(table.read()) == rows
    assert (after[TUE], after[WED]) == (before[TUE], before[WED])
    assert table.compact() == set()


def test_compaction_streams_sorted_rows_into_one_file_per_task(
    spark, table, monkeypatch
):
    table.append(
        make_df(
            spark, SCHEMA, [(key, 2, day) for key in "zA" for day in (MON, TUE, WED)]
        )
    )
    plans = capture_write_plans(monkeypatch, table.path)
    table.compact()
    assert ["Sort" in plan for plan in plans] == [False]
    files = sorted(Path(table.path).glob("day=*/*.parquet"))
    assert [file.name[:10] for file in files] == [
        "part-00000",
        "part-00001",
        "part-00002",
    ]
    keys = ["".join(pq.read_table(file)["key"].to_pylist()) for file in files]
    assert keys == ["Aabz", "Acz", "Adz"]


def test_compaction_sorts_large_partition_in_bounded_runs(spark, table, monkeypatch):
    monkeypatch.setattr("docklane.storage.table.SORTED_RUN_ROWS", 100)
    table.append(
        make_df(spark, SCHEMA, [("a", version, MON) for version in range(1000)])
    )
    rows = values(table.read())
    with pytest.raises(SimulatedCrash), stop_after_write(2):
        table.compact()
    run_files = Path(table.path).parent.glob("*.staging-*/rows/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in run_files) <= 150
    table.recover()
    assert table.files()[MON].count == 1 and values(table.read()) == rows


def test_rewrite_recovers_from_crash_between_partition_delete_and_write(table):
    with pytest.raises(SimulatedCrash), stop_after_write(2):
        table.rewrite(table.read([MON]).withColumn("version", F.lit(2)), [MON])
    shutil.rmtree(f"{table.path}/day={MON}")
    table.recover()
    assert values(table.read(), "key", "version") == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
        ("d", 1),
    ]


def test_upsert_keeps_top_ranked_version_per_key(spark, table):
    tuesday_files = list_partition_files(table, TUE)
    updates_df = make_df(
        spark, SCHEMA, [("a", 0, MON), ("b", 2, MON), ("b", 3, MON), ("e", 1, WED)]
    )
    upsert(table, updates_df, ["key"], [F.desc("version")])
    stored_versions = dict(values(table.read(), "key", "version"))
    assert stored_versions == {"a": 1, "b": 3, "c": 1, "d": 1, "e": 1}
    assert list_partition_files(table, TUE) == tuesday_files


def test_upsert_moves_key_across_partitions_and_ignores_stale_updates(spark, table):
    monday_files = list_partition_files(table, MON)
    updates_df = make_df(spark, SCHEMA, [("c", 2, WED), ("a", 0, TUE), ("b", 1, MON)])
    upsert_across_partitions(table, updates_df, ["key"], [F.desc("version")])
    assert values(table.read()) == [
        ("a", 1, MON),
        ("b", 1, MON),
        ("c", 2, WED),
        ("d", 1, WED),
    ]
    assert list_partition_files(table, MON) == monday_files


def test_upsert_reads_only_partitions_that_have_contained_its_keys(spark, table):
    def upsert_row(*row: object) -> set[date]:
        return upsert_across_partitions(
            table, make_df(spark, SCHEMA, [row]), ["key"], [F.desc("version")]
        )

    assert upsert_row("c", 2, WED) == {TUE, WED}
    # Corrupt Monday's file so that any read of that partition fails.
    Path(table.path, f"day={MON}", *list_partition_files(table, MON)).write_text(
        "no Parquet"
    )
    assert upsert_row("c", 2, WED) == {TUE, WED}
    assert upsert_row("new", 1, WED) == {WED}
    assert values(table.read([TUE, WED]), "key") == ["c", "d", "new"]
    assert spark.read.parquet(f"{table.path}.keys").count() == 6


def test_scratch_uses_checkpoint_directory_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(2), "lasting")
    with Scratch(spark, "passing") as scratch:
        _, metrics = scratch.keep_measured(spark.range(5), total=F.sum("id"))
        assert metrics == {"total": 10}
        assert Path(scratch.folder).parent == checkpoint_dir
        assert list_data_files(scratch.folder)
    assert not Path(scratch.folder).exists()
    assert materialized_df.count() == 2


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
