"""Consistency checks between the metrics within a report."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, double, string
from quarterlens.functions.arithmetic import EPSILON


class ConsistencyCheck(NamedTuple):
    """A SQL expression that derives a metric from others, with an absolute tolerance (``slack``) for rounding."""

    derived: str
    slack: float


CHECKS = {
    "totalassets": ConsistencyCheck("totalliabilities + shareholderequity", 0.2),
    "epsearningspershare": ConsistencyCheck(
        "try_divide(netincome, sharesoutstanding)", 0.02
    ),
    "grossmargin": ConsistencyCheck("try_divide(100 * grossprofit, revenue)", 1),
    "operatingmargin": ConsistencyCheck(
        "try_divide(100 * operatingincome, revenue)", 1
    ),
    "currentratio": ConsistencyCheck(
        "try_divide(totalcurrentassets, totalcurrentliabilities)", 0.02
    ),
    "debtequityratio": ConsistencyCheck(
        "try_divide(longtermdebt, shareholderequity)", 0.02
    ),
}


def with_consistency_checks(
    reports: DataFrame,
    checks: Mapping[str, ConsistencyCheck] = CHECKS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add ``checked``, the number of checks evaluated, and ``failed``, the sorted names of those that failed.

    A check is skipped if any input is null or its divisor is 0. It fails if the reported and
    derived values differ by more than ``slack + tolerance * abs(derived)``.
    """

    def check_failed_sql(metric: str) -> str:
        derived, abs_tolerance = checks[metric]
        max_diff = f"{double(abs_tolerance)} + {double(tolerance)} * abs({derived}) + {EPSILON}"
        return f"(abs({metric} - ({derived})) > {max_diff})"

    failures_sql = ", ".join(
        f"IF({check_failed_sql(metric)}, {string(metric)}, NULL)"
        for metric in sorted(checks)
    )
    check_count_sql = " + ".join(
        f"int({check_failed_sql(metric)} IS NOT NULL)" for metric in checks
    )
    return with_sql_columns(
        reports, checked=check_count_sql, failed=f"array_compact(array({failures_sql}))"
    )
