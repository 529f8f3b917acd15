"""Tests that the output file count depends on table size rather than the number of shuffle partitions."""

from tests.comparison import assert_same_rows
from tokenwharf.llm.files import Workspace, repartition_summary
from tokenwharf.sources.storage import Location


def test_writes_one_file_for_small_table_and_splits_larger_table_for_parallelism(
    spark, tmp_path
):
    workspace = Workspace(spark, "files", Location(spark, tmp_path))
    small_df = workspace.keep(spark.range(1000).repartition(50))
    assert (
        len(small_df.inputFiles())
        == len(workspace.keep(repartition_summary(small_df)).inputFiles())
        == 1
    )
    assert_same_rows(small_df, spark.range(1000))
    large_df = workspace.keep(spark.range(2**19, numPartitions=50))
    assert len(large_df.inputFiles()) == min(4, spark.sparkContext.defaultParallelism)
