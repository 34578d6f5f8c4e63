"""Test that block-wise operators match a single pass over each group, regardless of block size."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlens.operators.dedupe import deduplicate
from quarterlens.operators.ordering import (
    forward_fill_by_block,
    assign_row_index,
    with_running_totals,
)
from quarterlens.sources.tables import create_local_dataframe
from tests.support import assert_rows, configured

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
groups_strategy = st.dictionaries(
    st.sampled_from(["A", "B", None]),
    st.lists(st.none() | st.integers(0, 9), max_size=30),
)
block_size_strategy = st.integers(1, 7)


def make_keyed_df(spark, values_by_key: dict):
    rows = [
        (key, step, value)
        for key, values in values_by_key.items()
        for step, value in enumerate(values)
    ]
    return create_local_dataframe(
        spark, reversed(rows), "key STRING, step INT, x BIGINT"
    )


@few_examples
@given(groups_strategy, block_size_strategy)
def test_running_totals(spark, values_by_key, block_size):
    amounts = {
        key: [value or 0 for value in values] for key, values in values_by_key.items()
    }
    totals_df = with_running_totals(
        make_keyed_df(spark, amounts), ["key"], "step", f"step div {block_size}", ["x"]
    )
    assert_rows(
        totals_df.select("key", "step", "x_so_far", "x_total"),
        [
            (key, *indexed_total, sum(values))
            for key, values in amounts.items()
            for indexed_total in enumerate(accumulate(values))
        ],
    )


@few_examples
@given(groups_strategy, block_size_strategy)
def test_forward_fill_by_block(spark, values_by_key, block_size):
    def forward_fill(values: list):
        return enumerate(
            accumulate(values, lambda last, value: last if value is None else value)
        )

    assert_rows(
        forward_fill_by_block(
            make_keyed_df(spark, values_by_key),
            ["key"],
            "step",
            f"step div {block_size}",
            "x",
        ),
        [
            (key, *indexed_value)
            for key, values in values_by_key.items()
            for indexed_value in forward_fill(values)
        ],
    )


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_row_index_is_sequential_across_partitions(spark, size):
    df = spark.range(size).selectExpr("IF(id % 3 = 0, 0, id % 10) AS crowded", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df, row_count = assign_row_index(df, ["crowded", "id"])
    assert row_count == size
    assert indexed_df.rdd.getNumPartitions() >= min(size, 8)
    assert_rows(
        indexed_df, [(*row, index) for index, row in enumerate(sorted(df.collect()))]
    )


def test_row_index_checkpoint_truncates_shuffle_lineage(spark):
    indexed_df, _ = assign_row_index(spark.range(500).selectExpr("-id AS x"), ["x"])
    lineage = indexed_df._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage and "ShuffledRowRDD" not in lineage


def test_deduplicate_keeps_entire_latest_row(frame):
    versions = [
        ("A", 1, 5, 1.0),
        ("A", 2, 1, 2.0),
        ("A", 2, 2, None),
        ("A", 2, 2, None),
    ]
    df = frame("key STRING, at INT, tie INT, x DOUBLE", versions)
    assert_rows(deduplicate(df, ["key"], ["at", "tie"]), [("A", 2, 2, None)])
