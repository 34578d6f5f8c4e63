"""Feature importances and decision rule statistics for a fitted forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.functions import with_sql_columns, double, string, aggregate_by
from quarterlens.models.forest import Forest
from quarterlens.models.node_tables import LEAF
from quarterlens.models.trees import collect_forest_nodes
from quarterlens.operators.examples import EXAMPLE_KEY
from quarterlens.operators.ordering import assign_row_index
from quarterlens.sources.tables import create_local_dataframe


def rank_by_impurity(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return each feature's impurity-based ``importance`` and 1-based ``rank``."""
    ranked = enumerate(forest.importances().items(), start=1)
    rows = [
        (name, forest.train_rows, importance, rank)
        for rank, (name, importance) in ranked
    ]
    return create_local_dataframe(
        spark, rows, "feature STRING, train_rows BIGINT, importance DOUBLE, rank INT"
    )


def top_features(ranking: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` features of an impurity or permutation ranking, most important first."""
    return ranking.select("rank", "feature", "importance").orderBy("rank").limit(count)


def with_shuffled_values(
    df: DataFrame, columns: list[str], repeats: int, seed: int
) -> DataFrame:
    """Replicate each row ``repeats`` times, adding a 1-based ``repeat`` and a random row's ``columns`` as ``donated``.

    Each repeat is a permutation, so every row's values are used exactly once. Rows are ordered by
    a seeded hash within each repeat, then joined one-to-one on position.
    """
    replicated = df.selectExpr("*", f"explode(sequence(0, {repeats})) AS repeat")
    hashed = with_sql_columns(
        replicated, _draw=f"xxhash64({seed}L, repeat, {', '.join(EXAMPLE_KEY)})"
    )
    indexed, total_rows = assign_row_index(hashed, ["repeat", "_draw", *EXAMPLE_KEY])
    positioned = with_sql_columns(
        indexed, _place=f"row_index - repeat * {total_rows // (repeats + 1)}L"
    )
    permuted = positioned.filter("repeat > 0").selectExpr(
        "_place", "repeat", f"struct({', '.join(columns)}) AS donated"
    )
    return (
        positioned.filter("repeat = 0")
        .select("_place", *df.columns)
        .join(permuted, "_place")
        .drop("_place")
    )


def rank_by_permutation(
    forest: Forest, test_df: DataFrame, repeats: int = 5
) -> DataFrame:
    """Return each feature's drop in test accuracy per permutation, the mean drop as ``importance``, and its ``rank``.

    All permutations of all features are scored in one pass, and one row of counts per permutation is collected.
    """
    features = list(forest.features)
    test_df = test_df.select(*EXAMPLE_KEY, "label", *features)
    permuted = with_shuffled_values(
        test_df, features, repeats, forest.spec.seed
    ).selectExpr("*", f"explode(array({', '.join(map(string, features))})) AS shuffled")
    permuted = with_sql_columns(
        permuted,
        **{
            name: f"IF(shuffled = {string(name)}, donated.{name}, {name})"
            for name in features
        },
    )
    scored = forest.score(
        permuted.drop("donated").unionByName(test_df, allowMissingColumns=True)
    )
    counts_df = aggregate_by(
        scored,
        ["shuffled", "repeat"],
        size="count(*)",
        correct="count_if(prediction = label)",
    )
    counts = {(row.shuffled, row.repeat): row for row in counts_df.collect()}

    schema = "feature STRING, test_rows BIGINT, base_accuracy DOUBLE, drops ARRAY<DOUBLE>, importance DOUBLE, rank INT"
    if not counts:
        placeholder_rows = [
            (name, 0, None, None, None, rank)
            for rank, name in enumerate(sorted(features), start=1)
        ]
        return create_local_dataframe(test_df.sparkSession, placeholder_rows, schema)
    total = counts[None, None].size
    correct = counts[None, None].correct
    drops = {
        name: [
            correct - counts[name, repeat].correct for repeat in range(1, repeats + 1)
        ]
        for name in features
    }
    rows = [
        (
            name,
            total,
            correct / total,
            [drop / total for drop in drops[name]],
            sum(drops[name]) / (repeats * total),
            rank,
        )
        for rank, name in enumerate(
            sorted(features, key=lambda name: (-sum(drops[name]), name)), start=1
        )
    ]
    return create_local_dataframe(test_df.sparkSession, rows, schema)


def measure_segments(
    forest: Forest, examples: DataFrame, num_trees: int = 10, max_depth: int = 2
) -> DataFrame:
    """Return the split rule and example counts of each node down to ``max_depth`` in the first ``num_trees`` trees.

    ``path`` is ``T`` for the root, followed by ``L`` or ``R`` per branch. Each tree's top levels are compiled
    into one SQL expression that returns the deepest node a row reaches, so all nodes are counted in one pass.
    """
    spark = examples.sparkSession
    nodes = collect_forest_nodes(spark, forest, num_trees)
    rules = []

    def compile_node(tree: int, node: int, path: str) -> str:
        if nodes.feature[node] == LEAF:
            rules.append((tree, path, None, None))
            return string(path)
        feature = forest.features[nodes.feature[node]]
        threshold = float(nodes.threshold[node])
        rules.append((tree, path, feature, threshold))
        if len(path) > max_depth:
            return string(path)
        left = compile_node(tree, nodes.left[node], path + "L")
        right = compile_node(tree, nodes.right[node], path + "R")
        return f"IF({feature} <= {double(threshold)}, {left}, {right})"

    path_exprs = ", ".join(
        compile_node(tree, root, "T") for tree, root in enumerate(nodes.roots)
    )
    routed = examples.selectExpr(
        "label",
        f"posexplode(CAST(array({path_exprs}) AS ARRAY<STRING>)) AS (tree, reached)",
    )
    terminal_counts = aggregate_by(
        routed, ["tree", "reached"], node_rows="count(*)", positives="count_if(label)"
    )
    prefixes = terminal_counts.selectExpr(
        "*",
        "explode(transform(sequence(1, length(reached)), n -> left(reached, n))) AS path",
    )
    node_counts = aggregate_by(
        prefixes,
        ["tree", "path"],
        node_rows="sum(node_rows)",
        positives="sum(positives)",
    )
    tree_totals = aggregate_by(terminal_counts, ["tree"], train_rows="sum(node_rows)")
    segments = create_local_dataframe(
        spark, rules, "tree INT, path STRING, feature STRING, threshold DOUBLE"
    )
    segment_stats = segments.join(tree_totals, "tree", "left").join(
        node_counts, ["tree", "path"], "left"
    )
    segment_stats = segment_stats.fillna(0, ["train_rows", "node_rows", "positives"])
    return with_sql_columns(segment_stats, share="try_divide(node_rows, train_rows)")
