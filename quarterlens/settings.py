"""Shared job settings, with defaults, validation and JSON parsing."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, fields
from datetime import date

_DATE_FIELDS = ("price_start", "price_end", "cutoff")
_NUMERIC_FIELDS = (
    "outperformance",
    "initial_capital",
    "contribution",
    "commission",
    "tax_rate",
)
_FRACTION_FIELDS = ("commission", "tax_rate")
_COUNT_FIELDS = ("trees", "max_train_rows", "table_buckets", "quote_buckets")
_LOCATION_FIELDS = (
    "output_dir",
    "ticker_file",
    "market_dir",
    "reports_dir",
    "keystats_dir",
    "database_url",
)


@dataclass(frozen=True)
class Settings:
    """Configuration for the study period, model, trading rules and storage locations.

    Attributes:
        price_start: start of the study period (inclusive).
        price_end: end of the study period (exclusive).
        cutoff: last in-sample report date.
        outperformance: excess return over the index, as a fraction, required to count as outperforming.
        trees: number of trees per forest.
        seed: seed for all random operations.
        max_train_rows: maximum number of rows used to fit a forest, drawn as a seeded sample.
            Bounds the size of unpruned trees. All rows are still counted and scored.
        max_bins: number of quantile bins per feature for choosing splits. More bins give finer
            thresholds and increase training time proportionally.
        fit_partitions: number of partitions per fit. If unset, derived from the row count and tree depth.
        initial_capital: amount invested in a portfolio in its first quarter.
        contribution: amount added in each subsequent quarter.
        commission: fee on every purchase and sale, as a fraction.
        tax_rate: capital gains tax rate, as a fraction.
        read_statements: whether a research run parses the crawled pages.
        output_dir: output folder for tables, models and reports. A rerun with the same folder
            resumes. If unset, each run gets a new folder under ``spark.checkpoint.dir``.
        ticker_file: a two-column CSV ticker list to use in place of the ``universe`` table.
        market_dir: shared cache folder for the merged quotes and the trading calendar. The first job that
            needs them writes them in a single scan of the bars; they are rebuilt when an input changes.
        reports_dir: the output folder of ``ingest_statements``. If set, the panel and the key statistics
            are built from its reports as well as from the ``fundamentals`` table.
        keystats_dir: the output folder of ``build_keystats``, for batch jobs to read in place of
            the ``keystats`` table.
        database_url: JDBC URL of the report database; an embedded database is used if unset.
        table_buckets: number of hash buckets for tables that are updated in place. An update rewrites
            only the affected buckets, so aim for a few gigabytes per bucket.
        quote_buckets: minimum bucket count for the quotes in ``market_dir``. One task reads each bucket, so use at
            least one per core. The count grows with the ticker list and study period to keep buckets small.
    """

    price_start: date = date(2003, 1, 1)
    price_end: date = date(2024, 10, 31)
    cutoff: date = date(2023, 9, 30)
    outperformance: float = 0.1
    trees: int = 100
    seed: int = 137
    max_train_rows: int = 200_000
    max_bins: int = 32
    fit_partitions: int | None = None
    initial_capital: float = 10000.0
    contribution: float = 3000.0
    commission: float = 0.0025
    tax_rate: float = 0.19
    read_statements: bool = True
    output_dir: str | None = None
    ticker_file: str | None = None
    market_dir: str | None = None
    reports_dir: str | None = None
    keystats_dir: str | None = None
    database_url: str | None = None
    table_buckets: int = 8
    quote_buckets: int = 8

    def __post_init__(self) -> None:
        rules = (
            (_DATE_FIELDS, "a date", lambda value: type(value) is date),
            (
                _NUMERIC_FIELDS,
                "a finite number",
                lambda value: type(value) in (int, float) and math.isfinite(value),
            ),
            (_NUMERIC_FIELDS, "zero or more", lambda value: value >= 0),
            (_FRACTION_FIELDS, "at most 1", lambda value: value <= 1),
            (
                (*_COUNT_FIELDS, "seed", "max_bins"),
                "a whole number",
                lambda value: type(value) is int,
            ),
            (_COUNT_FIELDS, "at least 1", lambda value: value >= 1),
            (("max_bins",), "at least 2", lambda value: value >= 2),
            (
                ("fit_partitions",),
                "at least 1",
                lambda value: value is None or type(value) is int and value >= 1,
            ),
            (("read_statements",), "true or false", lambda value: type(value) is bool),
            (
                _LOCATION_FIELDS,
                "text",
                lambda value: value is None or isinstance(value, str),
            ),
            (
                ("price_end",),
                "after price_start",
                lambda value: value > self.price_start,
            ),
        )
        for field_names, expected, is_valid in rules:
            for name in field_names:
                if not is_valid(getattr(self, name)):
                    raise ValueError(
                        f"{name} must be {expected}, not {getattr(self, name)!r}"
                    )

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse a flat JSON object. Missing keys use their defaults and unknown keys raise ``ValueError``."""
        overrides = json.loads(text)
        if not isinstance(overrides, dict):
            raise ValueError("settings must be a JSON object")
        unknown_keys = sorted(set(overrides) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        dates = {
            name: date.fromisoformat(overrides[name])
            for name in _DATE_FIELDS
            if isinstance(overrides.get(name), str)
        }
        return cls(**{**overrides, **dates})


DEFAULTS = Settings()
