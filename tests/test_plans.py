"""Tests for physical plan properties that keep the jobs fast at scale."""

import re

import pytest

from quarterlens.operators.ordering import assign_range_blocks
from quarterlens.plans import features, portfolio, prices, selection, statements
from quarterlens.settings import Settings
from tests.support import collect_column, configured, executed_plan


@pytest.mark.parametrize(
    "job", [prices.quarter_end_prices, prices.stack_prices, prices.trend_flags]
)
def test_prices_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, sample, job
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(job(spark, sample))
    (scan,) = [line for line in plan.splitlines() if "price_bars" in line]
    assert "LessThan(date,2024-10-31)" in scan and "volume" not in scan


def test_pages_are_parsed_once(spark, sample):
    plan = executed_plan(statements.extract_statement_facts(spark, sample))
    assert [
        plan.count(expr)
        for expr in ("from_json(ArrayType", "from_json(MapType", "transform(dates")
    ] == [1, 1, 1]


def test_top_picks_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .*Partial", executed_plan(portfolio.top_picks(spark, sample))
    )


def test_range_blocks_are_balanced_for_tightly_clustered_scores(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        blocks_df = assign_range_blocks(
            spark.range(8000).selectExpr("0.5D + id * 1e-12 AS p1"), ["p1"]
        )
    assert max(collect_column(blocks_df.groupBy("block").count(), "count")) < 1500


def test_replay_does_not_explode_pick_list(spark, sample):
    assert "explode(array_distinct" not in executed_plan(
        selection.replay_selection(spark, sample, Settings(trees=2))
    )
