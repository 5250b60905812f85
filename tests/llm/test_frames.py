from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthfeed.llm.frames import map_groups, with_prefix_sums
from hearthfeed.llm.spans import find_line_spans, find_word_spans
from tests.llm.corpora import words
from tests.support.compare import collect_sorted_tuples


def decode_spans(spans) -> list[list[bytes]]:
    segments = [
        spans.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ]
    return [segments[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


@given(st.lists(st.text("ab\x00é \t\n\r", max_size=40), min_size=1, max_size=5))
def test_spans_match_words_and_lines_and_hash_without_collisions(texts):
    encoded = [text.encode() for text in texts]
    assert decode_spans(find_word_spans(encoded)) == [
        [word.encode() for word in words(text)] for text in texts
    ]
    line_spans = find_line_spans(encoded)
    assert decode_spans(line_spans) == [text.split(b"\n") for text in encoded]
    lines = sum(decode_spans(line_spans), [])
    hashes = line_spans.hashes().tolist()
    assert len(set(lines)) == len(set(hashes)) == len(set(zip(lines, hashes)))


def test_prefix_sums_handle_hot_key_spanning_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 12)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(0, 900, numPartitions=3).selectExpr(
        "id", "if(id % 3 > 0, NULL, id % 5) AS team"
    )
    summed_df = with_prefix_sums(
        df, ["team"], ["id"], before=F.col("id"), rank=F.lit(1)
    )
    actual = collect_sorted_tuples(
        summed_df.withColumn("task", F.spark_partition_id()),
        "team",
        "id",
        "before",
        "rank",
        "task",
    )
    for team in (None, 0, 1, 2, 3, 4):
        _, ids, prefix_sums, ranks, partition_ids = zip(
            *(row for row in actual if row[0] == team)
        )
        assert list(prefix_sums) == [0, *accumulate(ids)][:-1] and list(ranks) == list(
            range(len(ids))
        )
        assert team is not None or len(set(partition_ids)) > 3


def test_map_groups_processes_multi_batch_group_once_and_in_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    df = session.range(30).selectExpr("id % 3 AS team", "id").repartition(2, "team")

    def collect_ids(batches):
        yield pa.record_batch(
            {
                "ids": [
                    [row_id for batch in batches for row_id in batch["id"].to_pylist()]
                ]
            }
        )

    groups_df = map_groups(
        df.sortWithinPartitions("team", "id"), "team", collect_ids, "ids array<long>"
    )
    assert collect_sorted_tuples(groups_df) == [
        (list(range(team, 30, 3)),) for team in range(3)
    ]
