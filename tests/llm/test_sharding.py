"""Test that the shuffle matches Fisher-Yates exactly and writes each record once to evenly sized shards."""

import zlib
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarterlens.llm import jobs, sharding
from tests.llm.corpus import edge_case_rows, get_physical_plan, uses_python_udf
from tests.support import assert_rows, collect_column, collect_records


def assert_shards_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row["shard"] for row in rows)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_fisher_yates_expression_matches_in_place_shuffle(spark):
    draws_expr = "transform(sequence(0L, n - 1), step -> pmod(xxhash64(id, step), step + 1)) AS draws"
    buckets = spark.range(60).selectExpr("id", "IF(id = 0, 5000, 1 + id DIV 2) AS n")
    for bucket in collect_records(
        buckets.selectExpr(draws_expr, f"{sharding.fisher_yates('n', 'id')} AS places")
    ):
        items = list(range(len(bucket["draws"])))
        for step, swap_index in enumerate(bucket["draws"]):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert bucket["places"] == np.argsort(items).tolist()


def spark_hash(*values: np.integer) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value.tobytes(), state)
    return state - (state >> 63 << 64)


def test_shards_and_slots_match_reference_two_pass_shuffle(spark):
    seed, buckets, shuffled_ids = np.int64(5), [[] for _ in range(30)], []
    for doc_id in range(1000):
        buckets[spark_hash(seed, np.int64(doc_id)) % 30].append(doc_id)
    for bucket_id, items in enumerate(buckets):
        for step in range(len(items)):
            swap_index = spark_hash(seed, np.int32(bucket_id), np.int64(step)) % (
                step + 1
            )
            items[step], items[swap_index] = items[swap_index], items[step]
        shuffled_ids += items
    shards = [
        [doc_id for i, doc_id in enumerate(shuffled_ids) if i * 7 // 1000 == shard]
        for shard in range(7)
    ]

    docs = spark.range(1000).selectExpr("id AS doc_id", "repeat('x', 22) AS text")
    shuffled = sharding.shuffle_into_shards(docs, 7, seed=5, bucket_bytes=1000)
    expected = [
        (doc_id, shard, slot)
        for shard, ids in enumerate(shards)
        for slot, doc_id in enumerate(ids)
    ]
    assert_rows(shuffled.select("doc_id", "shard", "slot"), expected)
    partition_ids = collect_column(
        shuffled.select("slot", F.spark_partition_id().alias("task")), "task"
    )
    assert Counter(partition_ids) == dict(enumerate(map(len, buckets)))


def test_shuffle_shards_job_lists_every_written_document(
    spark, small_sample, small_texts
):
    manifest = jobs.shuffle_shards(spark, small_sample)
    texts = [(doc_id, text.encode()) for doc_id, text in small_texts.items()]
    assert_rows(
        manifest.drop("shard", "slot"),
        [(n, len(text) + 8, zlib.crc32(text), "rows", None) for n, text in texts],
    )
    assert_shards_balanced_and_contiguous(collect_records(manifest), 24)


def test_edge_case_rows_round_trip_through_shard_files(odd_docs, tmp_path):
    written = sharding.write_shards(
        odd_docs, str(tmp_path / "shards"), 3, bucket_bytes=1000
    )
    assert set(written.columns) == set(odd_docs.columns)
    assert_rows(
        written.select("doc_id", "text", "source", "bucket"),
        [(*row, "extra") for row in edge_case_rows()],
    )
    assert_shards_balanced_and_contiguous(collect_records(written), 3)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(num_partitions, seed):
        docs = spark.range(0, 2000, 1, num_partitions).selectExpr(
            "id AS doc_id", "'one text' AS text"
        )
        return [
            row["doc_id"]
            for row in collect_records(
                sharding.shuffle_into_shards(docs, 2, seed), "shard", "slot"
            )
        ]

    baseline = get_shuffled_ids(1, 1)
    assert baseline == get_shuffled_ids(7, 1)
    assert (
        np.abs(
            np.corrcoef([baseline, get_shuffled_ids(1, 2), range(2000)])[0, 1:]
        ).max()
        < 0.1
    )
    assert 0.45 < (np.diff(baseline) > 0).mean() < 0.55


def test_null_ids_are_distributed_across_all_shards(spark):
    docs = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "concat('text ', id) AS text"
    )
    rows = collect_records(sharding.shuffle_into_shards(docs, 10))
    null_id_counts = Counter(row["shard"] for row in rows if row["doc_id"] is None)
    assert all(60 < null_id_counts[shard] < 140 for shard in range(10))
    assert_shards_balanced_and_contiguous(rows, 10)


def test_records_are_shuffled_once_without_python_udfs(spark, small_sample):
    shuffled = sharding.shuffle_into_shards(jobs.read_documents(spark, small_sample), 4)
    assert get_physical_plan(shuffled).split("Union")[0].count("Exchange") == 1
    assert not uses_python_udf(shuffled)


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert sharding.write_shards(no_docs, str(tmp_path / "shards"), 3).count() == 0
