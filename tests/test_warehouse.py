from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from climbout.sources.scratch import get_checkpoint_dir
from climbout.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows


def ids(df):
    return [row[0] for row in collect_sorted_rows(df, "id")]


def test_written_rows_stay_invisible_until_published(spark, out_dir):
    writer = Warehouse(spark, out_dir)
    writer.replace("t", spark.range(2))
    pending_write = writer.write("t", spark.range(5, 7))
    reader = Warehouse(spark, out_dir)
    assert ids(reader.read("t")) == [0, 1]

    writer.publish({"t": pending_write})
    assert ids(reader.read("t")) == [0, 1]
    assert ids(Warehouse(spark, out_dir).read("t")) == [5, 6]


def test_writers_of_different_tables_preserve_each_others_commits(spark, out_dir):
    first_writer = Warehouse(spark, out_dir)
    second_writer = Warehouse(spark, out_dir)
    first_writer.replace("a", spark.range(1))
    first_writer.replace("b", spark.range(2))
    second_writer.replace("c", spark.range(3))
    assert Warehouse(spark, out_dir).table_names == ["a", "b", "c"]


def test_rewrite_changes_only_target_partitions_and_can_empty_one(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    partition_expr = F.col("id") % 3
    warehouse.replace("t", spark.range(9), partition_expr)
    original_dirs = set(warehouse.live_folders())
    warehouse.publish(
        {
            "t": warehouse.rewrite(
                "t", [0, 1], partition_expr, lambda df: df.filter("id = 4")
            )
        }
    )
    assert ids(warehouse.read("t")) == [2, 4, 5, 8]
    assert [
        Path(path).name for path in original_dirs & set(warehouse.live_folders())
    ] == ["part=2"]
    assert all(Path(path).exists() for path in original_dirs)


def test_rewrite_partitions_previously_unpartitioned_data(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    partition_expr = F.col("id") % 2
    warehouse.replace("t", spark.range(4))
    warehouse.publish(
        {
            "t": warehouse.rewrite(
                "t", [1], partition_expr, lambda df: df.filter("id <> 3")
            )
        }
    )
    assert ids(warehouse.read("t")) == [0, 1, 2]
    assert ids(warehouse.read("t", [0])) == [0, 2]


def test_partitions_from_older_layout_are_not_pruned(spark, out_dir):
    Warehouse(spark, out_dir).replace("t", spark.range(4), F.col("id") % 2)
    folder = Warehouse(spark, out_dir).folder
    folder.create_json(
        "_catalog/0000000002.json",
        {**folder.read_json("_catalog/0000000001.json"), "layout": 1},
    )
    assert ids(Warehouse(spark, out_dir).read("t", [7])) == [0, 1, 2, 3]


def test_empty_table_preserves_schema(spark, out_dir):
    stored_df = Warehouse(spark, out_dir).replace("t", spark.range(0), F.col("id"))
    assert stored_df.dtypes == [("id", "bigint")]
    assert stored_df.collect() == []


def test_unknown_table_raises_lookup_error(spark, out_dir):
    with pytest.raises(LookupError, match="no table t"):
        Warehouse(spark, out_dir).read("t")


def make_fake_session(master, conf):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    assert Path(get_checkpoint_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))
