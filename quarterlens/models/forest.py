"""Random forest that estimates the probability of a stock outperforming the index.

It is fitted as an MLlib regression forest on the 0/1 label. For binary labels, variance splits equal
Gini splits and a leaf's mean is its positive-class fraction, so this is a standard classification
forest. MLlib's classifier would merge sibling leaves with the same majority class, which coarsens the
probabilities. Trees with too many nodes for MLlib are trained with the same rules in
:mod:`~quarterlens.models.growing` and stored in a DataFrame.
"""

from __future__ import annotations

import json
import logging
import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, double
from quarterlens.models.growing import GROWN_TREE_SCHEMA, grow_trees
from quarterlens.models.node_tables import (
    NODE_SCHEMA,
    read_saved_nodes,
    unpack_trees,
    prune_small_splits,
)
from quarterlens.models.trees import with_mean_vote
from quarterlens.operators.examples import EXAMPLE_KEY
from quarterlens.session import map_concurrently
from quarterlens.settings import DEFAULTS
from quarterlens.sources.storage import Location, checkpoint, shared_folder, unique_name
from quarterlens.sources.tables import create_local_dataframe

_log = logging.getLogger(__name__)

# Maximum tree depth that MLlib supports.
_MAX_DEPTH = 30

# MLlib processes a level's nodes centrally, which is a bottleneck on the wide levels of large trees. Deep
# forests are therefore fitted as concurrent subforests, each sized for about this many leaves.
_GROVE_LEAVES = 50 * 2**15
_MIN_SUBFOREST_TREES = 25

# Beyond this depth, training cost is dominated by node count rather than row count.
_SHALLOW_DEPTH = 8

# Above this row count, deep trees have too many nodes for MLlib.
_MAX_DEEP_MLLIB_ROWS = 5_000

# Limit concurrent fits, since each one caches its training data.
_fit_semaphore = threading.BoundedSemaphore(8)

_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters; the defaults are the tuned values.

    Attributes:
        max_depth: maximum tree depth, or ``None`` for no limit.
        min_leaf: minimum rows per leaf, or a fraction of the training rows if below 1.
        min_split: minimum rows required to split a node.
        max_train_rows: maximum number of training rows; larger inputs are downsampled using the seed.
        partitions: number of training partitions, or ``None`` to derive it from row count and depth.
        max_bins: maximum number of quantile bins per feature for split candidates.
    """

    trees: int = DEFAULTS.trees
    max_depth: int | None = 5
    min_leaf: float = 2
    min_split: int = 5
    seed: int = DEFAULTS.seed
    max_train_rows: int = DEFAULTS.max_train_rows
    partitions: int | None = DEFAULTS.fit_partitions
    max_bins: int = DEFAULTS.max_bins

    @property
    def depth(self) -> int:
        """The effective depth limit."""
        return _MAX_DEPTH if self.max_depth is None else min(self.max_depth, _MAX_DEPTH)

    def has_large_trees(self, rows: int) -> bool:
        """Return whether trees trained on this many rows are too large for MLlib and must be built in a DataFrame."""
        return (
            self.depth > _SHALLOW_DEPTH
            and min(rows, self.max_train_rows) > _MAX_DEEP_MLLIB_ROWS
        )

    def leaf_rows(self, rows: int) -> int:
        """Return the minimum rows per leaf for the given training row count."""
        return (
            max(math.ceil(self.min_leaf * rows), 1)
            if self.min_leaf < 1
            else int(self.min_leaf)
        )

    def grove_sizes(self) -> list[int]:
        """Return the number of trees in each MLlib subforest."""
        max_trees = max(_GROVE_LEAVES // 2**self.depth, _MIN_SUBFOREST_TREES)
        num_subforests = math.ceil(self.trees / max_trees)
        return [
            len(range(index, self.trees, num_subforests))
            for index in range(num_subforests)
        ]


@dataclass(frozen=True)
class Forest:
    """A fitted forest, stored as either MLlib subforests (``groves``) or a DataFrame of large trees (``grown``).

    A forest fitted on empty input has neither and predicts a probability of 0 for every row.
    """

    features: tuple[str, ...]
    spec: ForestSpec
    train_rows: int
    groves: tuple[RandomForestRegressionModel, ...]
    grown: DataFrame | None = None

    def with_probability(self, rows: DataFrame, output_col: str = "p1") -> DataFrame:
        """Add the positive-class probability to a batch or streaming DataFrame. Features must not be null."""
        if self.grown is not None:
            return with_mean_vote(self.grown, self, rows, output_col)
        rows = with_sql_columns(
            _with_vectors(rows, self.features), **{output_col: "0D"}
        )
        for subforest, weight in self._weighted_groves():
            weighted_sum = f"least({output_col} + {double(weight)} * _vote, 1D)"
            rows = with_sql_columns(
                subforest.transform(rows), **{output_col: weighted_sum}
            ).drop("_vote")
        return rows.drop("_vector")

    def score(self, rows: DataFrame) -> DataFrame:
        """Add both class probabilities, ``p1`` and ``p0``, and the ``prediction``."""
        return _with_prediction(self.with_probability(rows))

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances in descending order, breaking ties by name."""
        decrease = dict.fromkeys(self.features, 0.0)
        if self.grown is not None:
            tree_importances = [
                tree.importances for tree in self.grown.select("importances").collect()
            ]
            decrease = dict(zip(self.features, map(math.fsum, zip(*tree_importances))))
        for subforest, weight in self._weighted_groves():
            for name, importance in zip(
                self.features, subforest.featureImportances.toArray()
            ):
                decrease[name] += weight * float(importance)
        total = sum(decrease.values()) or 1.0
        return {
            name: decrease[name] / total
            for name in sorted(decrease, key=lambda name: (-decrease[name], name))
        }

    def save(self, folder: Location) -> None:
        """Save the forest, its features and its hyperparameters as a new version in the folder."""
        paths = [f"groves/{unique_name()}" for _ in self.groves]
        map_concurrently(
            folder.spark,
            lambda pair: pair[0].save((folder / pair[1]).path),
            zip(self.groves, paths),
        )
        card = {
            "features": self.features,
            "spec": asdict(self.spec),
            "train_rows": self.train_rows,
            "groves": paths,
        }
        card["grove_trees"] = [subforest.getNumTrees for subforest in self.groves]
        if self.grown is not None:
            card["grown"] = f"grown/{unique_name()}"
            self.grown.write.parquet((folder / card["grown"]).path)
        versions = folder / "versions"
        (versions / f"{len(versions.names()):06d}.json").write_text(
            json.dumps(card, indent=2)
        )

    @staticmethod
    def is_saved(folder: Location) -> bool:
        """Return whether the folder contains a fully saved version."""
        return bool((folder / "versions").names())

    @classmethod
    def load(cls, folder: Location) -> Forest:
        """Load the latest version from the folder."""
        card = _read_latest_metadata(folder)
        paths = [(folder / path).path for path in card["groves"]]
        subforests = map_concurrently(
            folder.spark, RandomForestRegressionModel.load, paths
        )
        spec = ForestSpec(**card["spec"])
        large_trees = _read_grown_trees(folder, card)
        return cls(
            tuple(card["features"]),
            spec,
            card["train_rows"],
            tuple(subforests),
            large_trees,
        )

    @staticmethod
    def read_nodes(folder: Location) -> DataFrame:
        """Read the latest version's tree nodes as a DataFrame without loading the model."""
        card = _read_latest_metadata(folder)
        if (large_trees := _read_grown_trees(folder, card)) is not None:
            return unpack_trees(large_trees)
        tree_offsets = accumulate(card["grove_trees"], initial=0)
        node_dfs = [
            read_saved_nodes(folder / path, offset)
            for path, offset in zip(card["groves"], tree_offsets)
        ]
        return (
            reduce(DataFrame.union, node_dfs)
            if node_dfs
            else create_local_dataframe(folder.spark, [], NODE_SCHEMA)
        )

    def _weighted_groves(self) -> list[tuple[RandomForestRegressionModel, float]]:
        return [
            (subforest, subforest.getNumTrees / self.spec.trees)
            for subforest in self.groves
        ]


class TrainingSample(NamedTuple):
    """A training sample of ``used`` rows drawn from ``count`` examples."""

    rows: DataFrame
    count: int
    used: int
    two_classes: bool

    def give_large_trees(self, spec: ForestSpec) -> bool:
        """Return whether fitting ``spec`` on this sample builds the trees in a DataFrame instead of using MLlib."""
        return bool(self.two_classes) and spec.has_large_trees(self.used)


def training_rows(
    examples: DataFrame, features: Sequence[str], spec: ForestSpec
) -> TrainingSample:
    """Count the examples and draw the training sample. This is the only fitting step that scales with input size.

    The result can be reused for any subset of these features, given the same ``seed`` and ``max_train_rows``.
    """
    rows = examples.selectExpr(*EXAMPLE_KEY, *features, "double(label) AS _label")
    stat_exprs = ("count(*)", "min(_label) < max(_label)")
    count, two_classes = rows.selectExpr(*stat_exprs).first()
    if count <= spec.max_train_rows:
        return TrainingSample(rows, count, count, two_classes)
    rows = _sample(rows, count, spec)
    return TrainingSample(rows, count, *rows.selectExpr(*stat_exprs).first())


def fit_forest(
    examples: DataFrame | TrainingSample,
    features: Sequence[str],
    spec: ForestSpec = ForestSpec(),
) -> Forest:
    """Fit a forest to predict ``label``. Rows must be unique by ``ticker`` and ``quarter``.

    MLlib's bootstrap sampling depends on partition and row order. Rows are repartitioned and sorted by
    key, with a partition count determined only by the row count and ``spec``. The same input therefore
    produces the same forest on any cluster, and retried tasks draw the same samples.

    MLlib splits any node with enough rows for two leaves, so a larger ``min_split`` is enforced by
    pruning. This is equivalent to stopping early, since no split depends on its descendants.
    """
    sample = (
        examples
        if isinstance(examples, TrainingSample)
        else training_rows(examples, features, spec)
    )
    spark, (_, count, sample_size, two_classes) = sample.rows.sparkSession, sample
    if not count:
        return Forest(tuple(features), spec, 0, ())
    if sample.give_large_trees(spec):
        return fit_leaf_sizes(sample, features, spec, [spec.min_leaf])[0]
    rows = sample.rows.select(*EXAMPLE_KEY, *features, "_label")
    _log.info(
        "fitting %s on %d of %d rows and %d features",
        spec,
        sample_size,
        count,
        len(features),
    )
    num_partitions = spec.partitions or _task_count(sample_size, spec)
    partitioned = rows.repartition(num_partitions, *EXAMPLE_KEY).sortWithinPartitions(
        *EXAMPLE_KEY
    )
    vectors = _with_vectors(partitioned, features).select("_vector", "_label")
    # MLlib checkpoints the row-to-node assignment of deep trees.
    shared_folder(spark)
    tree_counts = spec.grove_sizes()
    needs_pruning = spec.min_split > 2 * math.ceil(spec.min_leaf)

    def fit_subforest(index: int) -> RandomForestRegressionModel:
        # MLlib adds the partition index to the seed, so subforest seeds must be far apart.
        estimator = _build_estimator(
            replace(spec, trees=tree_counts[index], seed=spec.seed + (index << 24)),
            len(features),
        )
        # Skip bootstrapping for single-class data: it adds nothing, and a tree with an empty sample would predict 0.
        estimator.setBootstrap(two_classes)
        with _fit_semaphore:
            subforest = estimator.fit(vectors)
        return (
            prune_small_splits(spark, subforest, spec.min_split)
            if needs_pruning
            else subforest
        )

    return Forest(
        tuple(features),
        spec,
        count,
        tuple(map_concurrently(spark, fit_subforest, range(len(tree_counts)))),
    )


def fit_leaf_sizes(
    sample: TrainingSample,
    features: Sequence[str],
    spec: ForestSpec,
    min_leaf_values: Sequence[float],
) -> list[Forest]:
    """Fit one forest per ``min_leaf`` value, as :func:`fit_forest` would. Large trees share most of the computation."""
    variants = [replace(spec, min_leaf=min_leaf) for min_leaf in min_leaf_values]
    if not sample.give_large_trees(spec):
        return [fit_forest(sample, features, variant) for variant in variants]
    for variant in variants:
        _log.info(
            "fitting %s on %d of %d rows and %d features",
            variant,
            sample.used,
            sample.count,
            len(features),
        )
    hashed = with_sql_columns(
        sample.rows,
        _ticket=f"xxhash64({spec.seed}L, 'draws', {', '.join(EXAMPLE_KEY)})",
    )
    leaf_sizes = [variant.leaf_rows(sample.used) for variant in variants]
    tree_dfs = grow_trees(
        hashed.select(*features, "_label", "_ticket"),
        sample.used,
        features,
        spec,
        leaf_sizes,
    )
    return [
        Forest(tuple(features), variant, sample.count, (), trees)
        for variant, trees in zip(variants, tree_dfs)
    ]


def score_with_forests(rows: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Score the rows with several forests in one pass, using each forest's key as its ``run_id``."""
    columns = rows.columns
    for run_id, forest in forests.items():
        rows = forest.with_probability(rows, f"_p1_{run_id}")
    run_structs = ", ".join(
        f"struct({run_id}L AS run_id, _p1_{run_id} AS p1)" for run_id in forests
    )
    return _with_prediction(rows.selectExpr(*columns, f"inline(array({run_structs}))"))


def _read_latest_metadata(folder: Location) -> dict:
    versions = (folder / "versions").names()
    if not versions:
        raise FileNotFoundError(f"no forest is stored in {folder.path}")
    return json.loads((folder / "versions" / versions[-1]).read_text())


def _read_grown_trees(folder: Location, card: dict) -> DataFrame | None:
    return (
        folder.spark.read.schema(GROWN_TREE_SCHEMA).parquet(
            (folder / card["grown"]).path
        )
        if "grown" in card
        else None
    )


def _with_prediction(rows: DataFrame) -> DataFrame:
    return with_sql_columns(rows, p0="1 - p1", prediction="p1 > 0.5D")


def _with_vectors(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_vector").transform(
        rows
    )


def _sample(rows: DataFrame, count: int, spec: ForestSpec) -> DataFrame:
    """Sample the ``max_train_rows`` rows with the lowest key hashes. A loose prefilter avoids sorting all rows."""
    key_hash = F.pmod(F.xxhash64(*EXAMPLE_KEY, F.lit(spec.seed)), F.lit(count))
    candidates = rows.filter(key_hash < 2 * spec.max_train_rows + 100)
    return checkpoint(
        candidates.orderBy(key_hash, *EXAMPLE_KEY).limit(spec.max_train_rows)
    )


def _task_count(rows: int, spec: ForestSpec) -> int:
    """Choose a task count that balances row parallelism against the cost of each task's per-node histograms."""
    histogram_cost = 500 if spec.depth <= _SHALLOW_DEPTH else 10_000
    return max(math.isqrt(rows // histogram_cost), math.ceil(rows / _MAX_ROWS_PER_TASK))


def _build_estimator(spec: ForestSpec, feature_count: int) -> RandomForestRegressor:
    min_leaf_rows, min_leaf_fraction = (
        (1, spec.min_leaf) if spec.min_leaf < 1 else (int(spec.min_leaf), 0.0)
    )
    return RandomForestRegressor(
        featuresCol="_vector",
        labelCol="_label",
        predictionCol="_vote",
        numTrees=spec.trees,
        maxDepth=spec.depth,
        maxBins=spec.max_bins,
        minInstancesPerNode=min_leaf_rows,
        minWeightFractionPerNode=min_leaf_fraction,
        featureSubsetStrategy=str(math.isqrt(feature_count)),
        cacheNodeIds=spec.depth > _SHALLOW_DEPTH,
        seed=spec.seed,
    )
