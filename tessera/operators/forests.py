"""What saved tree models say about themselves: their splits, and the scores of smaller forests inside a large one.

MLlib saves a forest as a table of nodes. Within a tree, nodes are numbered so that a parent comes before
its children and leaves follow each other from left to right.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.models import fitted_forests


def saved_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The nodes of all trees of a pipeline model saved at ``folder``, one row each.

    Trees are numbered within their ``stage``, because a model may hold several forests.
    """
    stage = F.regexp_extract("_metadata.file_path", r"/stages/(\d+)_[^/]*/data/", 1).cast("int")
    return spark.read.parquet(f"{folder}/stages/*/data").select(stage.alias("stage"), "treeID", "nodeData.*")


def split_counts(spark: SparkSession, folder: str, features: Sequence[str]) -> DataFrame:
    """``feature, fscore``: how many nodes of the saved model split on each feature that it uses.

    ``features`` are the names in the order in which the model was given them.
    """
    names = spark.createDataFrame(list(enumerate(features)), "at int, feature string")
    splits = saved_nodes(spark, folder).where("leftChild >= 0").groupBy(F.col("split.featureIndex").alias("at"))
    return splits.agg(F.count("*").cast("double").alias("fscore")).join(names, "at").select("feature", "fscore")


def leaf_probabilities(nodes: pd.DataFrame, depths: Sequence[int]) -> np.ndarray:
    """For each depth, tree and leaf: the chance of class 1 where a tree of that depth would stop.

    ``nodes`` has ``treeID, id, leftChild, rightChild, impurityStats``. A tree grown from the root down is, cut
    off at a depth, a tree of that depth.
    """
    nodes = nodes.sort_values(["treeID", "id"])
    tree, left = nodes["treeID"].to_numpy(), nodes["leftChild"].to_numpy()
    first = np.searchsorted(tree, tree)
    stats = np.stack(nodes["impurityStats"].to_numpy())
    chance = stats[:, 1] / stats.sum(axis=1)
    parent = np.full(len(nodes), -1)
    inner = np.flatnonzero(left >= 0)
    for child in (left, nodes["rightChild"].to_numpy()):
        parent[first[inner] + child[inner]] = inner
    depth, above = np.zeros(len(nodes), np.int64), parent.copy()
    while (above >= 0).any():
        depth += above >= 0
        above = np.where(above >= 0, parent[above], -1)
    leaves = np.flatnonzero(left < 0)
    number = np.arange(len(leaves)) - np.searchsorted(tree[leaves], tree[leaves])
    found = np.zeros((len(depths), int(tree.max()) + 1, int(number.max()) + 1))
    stop = leaves.copy()
    for i in np.argsort(depths)[::-1]:
        while (deep := depth[stop] > depths[i]).any():
            stop[deep] = parent[stop[deep]]
        found[i, tree[leaves], number] = chance[stop]
    return found


def nested_forest_scores(model: PipelineModel, folder: str, df: DataFrame, trees: Sequence[int],
                         depths: Sequence[int], keep: Sequence[str]) -> DataFrame:
    """``keep``, ``n_trees``, ``max_depth`` and ``score`` of the forests inside a random forest saved at ``folder``.

    Such a forest is the first ``n_trees`` trees, cut off at ``max_depth``. One row a setting for each row of
    ``df``, which passes through the large forest once. The driver holds a number per leaf and depth.
    """
    columns = ["stage", "treeID", "id", "leftChild", "rightChild", "impurityStats"]
    nodes = saved_nodes(df.sparkSession, folder).select(*columns).toPandas()
    nodes["treeID"] = nodes.groupby(["stage", "treeID"]).ngroup()
    chances = leaf_probabilities(nodes, depths)
    sizes = np.array(trees)

    @F.pandas_udf("array<double>")
    def score(leaves: pd.Series) -> pd.Series:
        if not len(leaves):
            return pd.Series([], dtype=object)
        at = np.stack(leaves.to_numpy()).astype(np.int64)
        summed = [table[np.arange(at.shape[1]), at].cumsum(axis=1)[:, sizes - 1] / sizes for table in chances]
        return pd.Series(list(np.concatenate(summed, axis=1)))

    parts = [forest.setLeafCol(f"_leaves_{i}") for i, (_, forest) in enumerate(fitted_forests(model))]
    leaves = F.concat(*[vector_to_array(F.col(f"_leaves_{i}")) for i in range(len(parts))])
    scored = model.transform(df).select(*keep, F.posexplode(score(leaves)).alias("_at", "score"))
    settings = df.sparkSession.createDataFrame(
        [(i, n, d) for i, (d, n) in enumerate((d, n) for d in depths for n in trees)], "_at int, n_trees int, max_depth int")
    return scored.join(F.broadcast(settings), "_at").select(*keep, "n_trees", "max_depth", "score")
