"""Stock selection jobs, using a random forest trained on all in-sample rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterlens.columns import SELECTION_FEATURES
from quarterlens.functions import aggregate_by
from quarterlens.functions.arithmetic import nan_to_null
from quarterlens.functions.dates import QUARTERS_PER_YEAR, first_day_of, quarter_of
from quarterlens.models.forest import Forest, fit_forest
from quarterlens.models.shapley import compute_contributions
from quarterlens.models.votes import with_vote_spread
from quarterlens.operators.examples import (
    EXAMPLE_KEY,
    candidates,
    build_labelled_examples,
)
from quarterlens.operators.picks import (
    PICKED_TICKERS,
    compute_annual_index_returns,
    compute_annual_stock_returns,
)
from quarterlens.operators.prices import get_quarterly_closes
from quarterlens.operators.sheets import unpivot_sheets
from quarterlens.plans.inputs import (
    get_scoring_quarters,
    prepare_model_input,
    read_keystats,
    build_tuned_spec,
)
from quarterlens.settings import DEFAULTS, Settings
from quarterlens.sources.stages import store
from quarterlens.sources.storage import Location, checkpoint, job_folder
from quarterlens.sources.tables import read_table, create_local_dataframe


def select_stocks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    quarters: Sequence[str] | None = None,
    features: Sequence[str] = SELECTION_FEATURES,
) -> DataFrame:
    """Select the stocks to buy per quarter (by default the four after the cutoff) and write them to ``pick_lists``."""
    keystats = read_keystats(spark, data_dir, settings)
    quarters = quarters or get_scoring_quarters(settings)
    forest = fit_selection_forest(keystats, settings, features)
    quarterly_picks = pick_lists(
        forest.score(candidates(keystats, quarters)), quarters, forest
    )
    return store(
        quarterly_picks, job_folder(spark, "select_stocks", settings) / "pick_lists"
    )


def explain_picks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    quarters: Sequence[str] | None = None,
    features: Sequence[str] = SELECTION_FEATURES,
) -> DataFrame:
    """Return each feature's contribution to the score of each ``select_stocks`` candidate.

    The contributions are Shapley values that sum to the score ``p1`` minus the ``baseline``.
    The forest is saved to ``model``. Returns no rows if there are no training examples.
    """
    keystats = read_keystats(spark, data_dir, settings)
    model_dir = job_folder(spark, "explain_picks", settings) / "model"
    forest, scored = _save_model_and_score(
        keystats, model_dir, settings, quarters, features
    )
    output_exprs = (
        "feature",
        "value",
        "contribution",
        "baseline",
        "p1",
        "prediction AS picked",
    )
    return compute_contributions(
        Forest.read_nodes(model_dir), forest, scored
    ).selectExpr(*EXAMPLE_KEY, *output_exprs)


def pick_confidence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    quarters: Sequence[str] | None = None,
    features: Sequence[str] = SELECTION_FEATURES,
) -> DataFrame:
    """Measure tree agreement for each ``select_stocks`` prediction, to show which might flip with another seed.

    A prediction is ``firm`` if its score ``p1`` is more than two standard errors from 0.5. The forest is
    saved to ``model``. Returns no rows if there are no training examples.
    """
    keystats = read_keystats(spark, data_dir, settings)
    model_dir = job_folder(spark, "pick_confidence", settings) / "model"
    forest, scored = _save_model_and_score(
        keystats, model_dir, settings, quarters, features
    )
    confidence_exprs = (
        "trees_for",
        "standard_error",
        "abs(p1 - 0.5D) > 2 * standard_error AS firm",
    )
    vote_spread = with_vote_spread(Forest.read_nodes(model_dir), forest, scored)
    return vote_spread.selectExpr(
        *EXAMPLE_KEY, "p1", "prediction AS picked", *confidence_exprs
    )


def replay_selection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    quarter: str | None = None,
    features: Sequence[str] = SELECTION_FEATURES,
) -> DataFrame:
    """Rerun the selection for a past quarter and compute its one-year forward return from the price sheets.

    Defaults to the cutoff's quarter. That quarter is in-sample, so this checks the pipeline from
    picks to realised returns and does not evaluate the model.
    """
    quarter = quarter or quarter_of(settings.cutoff)
    end_quarter = quarter_of(first_day_of(quarter), QUARTERS_PER_YEAR)
    keystats = read_keystats(spark, data_dir, settings)
    forest = fit_selection_forest(keystats, settings, features)
    closes = get_quarterly_closes(
        unpivot_sheets(read_table(spark, data_dir, "price_sheets")),
        quarter,
        end_quarter,
    )
    scored = forest.score(candidates(keystats, [quarter])).join(
        compute_annual_stock_returns(closes), EXAMPLE_KEY, "left"
    )
    portfolio = pick_lists(
        scored,
        [quarter],
        forest,
        portfolio_return=nan_to_null("avg(IF(prediction, stock_return, NULL))"),
    )
    comparison = portfolio.join(
        compute_annual_index_returns(read_table(spark, data_dir, "index_bars")),
        "quarter",
        "left",
    )
    return comparison.select(
        "quarter", "candidates", "tickers", "portfolio_return", "index_return"
    )


def fit_selection_forest(
    keystats: DataFrame,
    settings: Settings,
    features: Sequence[str] = SELECTION_FEATURES,
) -> Forest:
    """Fit a forest with the tuned hyperparameters on all in-sample examples in the key statistics."""
    examples = build_labelled_examples(
        keystats, settings.cutoff, settings.outperformance
    )
    return fit_forest(
        prepare_model_input(examples, features), features, build_tuned_spec(settings)
    )


def pick_lists(
    scored: DataFrame, quarters: Sequence[str], forest: Forest, **aggregates: str
) -> DataFrame:
    """Return the picks and any extra aggregates per requested quarter, including quarters with no candidates."""
    quarterly_picks = aggregate_by(
        scored, ["quarter"], candidates="count(*)", tickers=PICKED_TICKERS, **aggregates
    )
    quarter_rows = [(quarter, forest.train_rows) for quarter in sorted(set(quarters))]
    return (
        create_local_dataframe(
            scored.sparkSession, quarter_rows, "quarter STRING, train_rows BIGINT"
        )
        .join(quarterly_picks, "quarter", "left")
        .selectExpr(
            "quarter",
            "train_rows",
            "coalesce(candidates, 0) AS candidates",
            "coalesce(array_size(tickers), 0L) AS picks",
            "coalesce(tickers, array()) AS tickers",
            *aggregates,
        )
    )


def _save_model_and_score(
    keystats: DataFrame,
    model_dir: Location,
    settings: Settings,
    quarters: Sequence[str] | None,
    features: Sequence[str],
) -> tuple[Forest, DataFrame]:
    """Fit and save the selection forest, and return it with the scored candidates (empty without training examples)."""
    forest = fit_selection_forest(keystats, settings, features)
    forest.save(model_dir)
    candidates_df = candidates(
        keystats, quarters or get_scoring_quarters(settings)
    ).filter(f"{forest.train_rows} > 0")
    return forest, checkpoint(
        forest.score(candidates_df.select(*EXAMPLE_KEY, *features))
    )
