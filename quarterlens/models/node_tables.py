"""Read, prune and serialize tree node tables. Only this module depends on the schema of MLlib's saved nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.sources.storage import Location, scratch_folder

LEAF = -1
NODE_SCHEMA = "tree INT, node INT, feature INT, threshold DOUBLE, left INT, right INT, samples BIGINT, p1 DOUBLE"

_MLLIB_NODE_SCHEMA = """treeID INT, nodeData STRUCT<
    id INT, prediction DOUBLE, impurity DOUBLE, impurityStats ARRAY<DOUBLE>, rawCount BIGINT, gain DOUBLE,
    leftChild INT, rightChild INT,
    split STRUCT<featureIndex INT, leftCategoriesOrThreshold ARRAY<DOUBLE>, numCategories INT>>"""


def read_saved_nodes(model_dir: Location, first_tree: int) -> DataFrame:
    """Read a saved model's nodes as :data:`NODE_SCHEMA` rows, numbering its trees from ``first_tree``."""
    return _read_mllib_nodes(model_dir / "data").selectExpr(
        f"treeID + {first_tree} AS tree",
        "nodeData.id AS node",
        "nodeData.split.featureIndex AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.rawCount AS samples",
        "nodeData.prediction AS p1",
    )


def prune_small_splits(
    spark: SparkSession, model: RandomForestRegressionModel, min_split: int
) -> RandomForestRegressionModel:
    """Return the model with every node of fewer than ``min_split`` rows converted to a leaf.

    The model is saved once. Its node table is rewritten and the model reloaded only if there is a split to prune.
    """
    node = F.col("nodeData")
    too_small = (node["rawCount"] < min_split) & (node["leftChild"] != LEAF)
    leaf = node.withField("leftChild", F.lit(LEAF)).withField("rightChild", F.lit(LEAF))
    with scratch_folder(spark, "nodes") as temp_dir:
        model_dir = temp_dir / "model"
        unpruned_dir = temp_dir / "uncut"
        model.save(model_dir.path)
        (model_dir / "data").move_to(unpruned_dir)
        nodes_df = _read_mllib_nodes(unpruned_dir)
        if nodes_df.filter(too_small).isEmpty():
            return model
        nodes_df.withColumn(
            "nodeData", F.when(too_small, leaf).otherwise(node)
        ).write.parquet((model_dir / "data").path)
        return RandomForestRegressionModel.load(model_dir.path)


def pack_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, which Spark shuffles far more cheaply than individual rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    """Deserialize a table written by :func:`pack_table`."""
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def pack_trees(nodes_df: DataFrame) -> DataFrame:
    """Serialize :data:`NODE_SCHEMA` rows into one ``tree, packed`` row per tree."""

    def pack_tree(tree: pa.Table) -> pa.Table:
        sorted_nodes = tree.sort_by("node").drop_columns(["tree", "node"])
        return pa.table(
            {"tree": tree["tree"][:1], "packed": [pack_table(sorted_nodes)]}
        )

    return nodes_df.groupBy("tree").applyInArrow(pack_tree, "tree INT, packed BINARY")


def unpack_trees(trees_df: DataFrame) -> DataFrame:
    """Deserialize packed trees into :data:`NODE_SCHEMA` rows."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes in iter_tree_nodes(batch):
                yield from nodes.to_batches()

    return trees_df.select("tree", "packed").mapInArrow(unpack_batches, NODE_SCHEMA)


def iter_tree_nodes(trees: pa.Table | pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield one :data:`NODE_SCHEMA` table per packed tree."""
    for tree, packed in zip(trees["tree"].to_pylist(), trees["packed"]):
        nodes = unpack(packed.as_py())
        id_columns = {
            "tree": np.full(len(nodes), tree, np.int32),
            "node": np.arange(len(nodes), dtype=np.int32),
        }
        yield pa.table({**id_columns, **dict(zip(nodes.column_names, nodes.columns))})


def _read_mllib_nodes(location: Location) -> DataFrame:
    return location.spark.read.schema(_MLLIB_NODE_SCHEMA).parquet(location.path)
