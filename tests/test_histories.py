"""Tests that partitioning histories into blocks does not change results."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from quarterlens.operators import features as operators
from quarterlens.operators.histories import MAX_UNSPLIT_HISTORY_ROWS
from quarterlens.operators.reports import COMPANY_HISTORIES, build_company_histories
from quarterlens.operators.series import with_forward_returns
from quarterlens.plans import features
from quarterlens.sources.tables import read_table
from tests.builders import load, quarter_end
from tests.support import assert_rows, utc_timestamp, write_tables

LOADED_AT = utc_timestamp("2024-01-01")


@pytest.mark.parametrize("block_rows", [1, 3, 7, 20])
def test_results_match_unsplit_histories_for_any_block_size(frame, block_rows):
    rng = random.Random(block_rows)

    def random_or_null(fill_rate: float) -> float | None:
        return float(rng.randint(0, 9)) if rng.random() < fill_rate else None

    df = frame(
        "source_name STRING, date DATE, loaded_at TIMESTAMP, dense DOUBLE, sparse DOUBLE, last_only DOUBLE",
        [
            (
                f"C{length}",
                quarter_end(n),
                LOADED_AT,
                random_or_null(0.8),
                random_or_null(0.06),
                random_or_null(n == length),
            )
            for length in (0, 1, 2, 5, 17, 18, 19, 45, 70)
            for n in range(length + 1)
        ],
    )
    columns = ["dense", "sparse", "last_only"]
    return_columns = {f"{name}_return": name for name in columns}
    for operator in (
        lambda histories: operators.impute(df, histories, dict.fromkeys(columns, "-1")),
        lambda histories: operators.with_growth(df, histories, columns),
        lambda histories: histories.apply(
            df,
            lambda df, history: with_forward_returns(df, return_columns, history),
            columns,
        ),
    ):
        expected = operator(COMPANY_HISTORIES).drop("loaded_at").collect()
        assert_rows(
            operator(replace(COMPANY_HISTORIES, block_rows=block_rows)).drop(
                "loaded_at"
            ),
            expected,
        )


def timestamp_at_hour(hour_offset: int) -> str:
    return (LOADED_AT + timedelta(hours=hour_offset)).isoformat()


def test_duplicate_loads_do_not_trigger_block_partitioning(spark, tmp_path):
    loads = [
        load("A", "2023-03-31", timestamp_at_hour(hour), revenue=1)
        for hour in range(MAX_UNSPLIT_HISTORY_ROWS + 1)
    ]
    data_dir = write_tables(tmp_path, fundamentals=loads)
    assert (
        build_company_histories(read_table(spark, data_dir, "fundamentals")).block_rows
        is None
    )
