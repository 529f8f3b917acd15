"""Tests that results are unchanged after shuffle output is lost, as happens on executor failure."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, random_prose
from tokenwharf.llm import queries

QUERIES = [
    queries.packed_pieces,
    queries.contamination_report,
    queries.pseudo_likelihood_scores,
    queries.simhash_groups,
    queries.quality_scores,
    queries.training_slots,
    queries.chat_perspectives,
    queries.document_shards,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic documents with derived labels, benchmark items and chat turns, and return their directory."""
    rng = random.Random(5)
    root = tmp_path_factory.mktemp("corpus")
    texts = [random_prose(rng, 200) for _ in range(50)]
    docs_df = make_documents_df(spark, enumerate(texts + texts[:10])).repartition(2)
    tables = {
        "documents": docs_df,
        "labels": docs_df.selectExpr("doc_id", "doc_id % 2 AS quality"),
        "benchmark": docs_df.filter("doc_id < 3").selectExpr(
            "doc_id AS item_id", "left(text, 200) AS text"
        ),
        "conversations": docs_df.selectExpr(
            "doc_id % 5 AS conv_id", "doc_id AS turn", "doc_id % 3 AS role", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


@contextmanager
def losing_shuffles(spark):
    """Unregister each new shuffle's map outputs once, as soon as it completes. Yield the affected shuffle IDs."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    lost_ids = set()
    first_id = spark._jsc.sc().newShuffleId()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.002):
            registered_ids = set(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
            )
            for shuffle_id in registered_ids - lost_ids - set(range(first_id)):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor(
                        spark._jsc.sc().env().executorId()
                    )
                    tracker.incrementEpoch()
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield lost_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_same_rows_after_shuffle_loss(spark, folder, query):
    expected = query(spark, folder).collect()
    with losing_shuffles(spark) as lost_ids:
        actual = query(spark, folder).collect()
    assert expected and lost_ids
    assert_same_rows(
        [(repr(row),) for row in actual], [(repr(row),) for row in expected]
    )
