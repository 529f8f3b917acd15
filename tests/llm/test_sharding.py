"""Tests that shards are contiguous ranges of balanced size, even with a hot key."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns
from tokenwharf.llm import queries
from tokenwharf.llm.ranges import RangePartitioner
from tokenwharf.llm.sharding import assign_shards, shard_documents, write_shards


def collect_in_slot_order(sharded_df):
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, key=lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


def assert_shards_balanced(rows, num_shards):
    sizes = [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    target_size = sum(sizes) / num_shards
    tolerance = max(0.001 * target_size, max(row.size for row in rows) / 2)
    assert all(
        abs(end - target_size * count) <= tolerance
        for count, end in enumerate(accumulate(sizes), 1)
    )


def skewed_df(spark):
    rng = random.Random(0)
    keys = (
        ["hot"] * 2000
        + [None, "", "é", "🪙", "￿", '"\\'] * 50
        + [f"k{rng.random()}" for _ in range(3700)]
    )
    rows = [
        (tiebreaker, key, rng.randrange(1, 400 if key and key > "k0.9" else 20))
        for tiebreaker, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "tie bigint, key string, size bigint")


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_balanced_ranges_despite_key_skew(spark, shards):
    rows = collect_in_slot_order(
        assign_shards(
            skewed_df(spark), shards, F.col("key"), F.col("tie"), F.col("size")
        )
    )
    sort_keys = [(row.key is not None, row.key, row.tie) for row in rows]
    assert len(rows) == 6000 and sort_keys == sorted(sort_keys)
    assert_shards_balanced(rows, shards)


def test_sharding_colocates_small_groups_and_ignores_input_partitioning(spark):
    def make_sharded_df(num_partitions):
        return assign_shards(
            spark.range(6000).repartition(num_partitions),
            7,
            F.col("id") % 401,
            F.col("id"),
            F.lit(1),
        )

    rows = make_sharded_df(1).collect()
    assert len({(row.id % 401, row.shard) for row in rows}) == 401
    assert_same_rows(make_sharded_df(5), rows)


def test_range_partitioner_weights_rows_by_size(spark):
    sort_key = F.struct("key", "tie")
    partitioner = RangePartitioner.of(skewed_df(spark), sort_key, F.col("size"), 5000)
    sizes = [
        size
        for _, size in skewed_df(spark)
        .groupBy(partitioner.number(sort_key))
        .sum("size")
        .collect()
    ]
    assert max(sizes) < 2 * 5000 and len(sizes) == pytest.approx(
        sum(sizes) / 5000, rel=0.2
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)] * 50, [*EDGE_CASE_ROWS, (1, "x" * 3_000_000)]],
    ids=["none", "same", "odd"],
)
def test_edge_case_documents_keep_columns_and_get_unique_slots(spark, rows):
    corpus_df = with_clashing_columns(make_documents_df(spark, rows))
    sharded_rows = collect_in_slot_order(
        shard_documents(corpus_df.withColumn("shard", F.lit("old")), 24)
    )
    assert_same_rows([row[:-2] for row in sharded_rows], corpus_df)
    assert all(0 <= row.shard < 24 for row in sharded_rows)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    sharded_df = shard_documents(
        make_documents_df(spark, [(index, f"text {index}") for index in range(300)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/part-*"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [row.doc_id for row in collect_in_slot_order(sharded_df)]


def test_sample_data_shards_are_complete_and_balanced(spark, sample_dir):
    rows = collect_in_slot_order(queries.document_shards(spark, sample_dir))
    documents = queries.read_table(spark, sample_dir, "documents").collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (row.doc_id, len(row.text.encode()) + 8) for row in documents
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert_shards_balanced(rows, 24)
