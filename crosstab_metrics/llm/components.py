"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.settings import MAX_GROUP_ROWS
from crosstab_metrics.sources.scratch import checkpoint, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(a, b)`` edges with the smallest node in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the lowest-hash node among itself and its neighbours, which shrinks even a long path
    by a constant factor. Once the graph is small enough, a single task runs union-find on it.
    Self-loops are ignored.
    """
    max_edges = MAX_GROUP_ROWS.of(edges.sparkSession)
    contractions: list[Lookup] = []
    while True:
        edges, metrics = checkpoint_with_metrics(
            edges.where("a != b"), links=F.count("*")
        )
        if metrics["links"] <= max_edges:
            break
        contractions.append(_contract_graph(edges, seed=len(contractions)))
        contracted = relabel_nodes(
            relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
        )
        edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()

    labels = edges.coalesce(1).mapInArrow(_label_small_graph, "node long, label long")
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = relabel_nodes(contraction.table, "label", Lookup(labels, ["node"]))
    labels = checkpoint(labels)
    min_nodes = labels.groupBy("label").agg(F.min("node")).toDF("node", "label")
    return relabel_nodes(labels, "label", Lookup(min_nodes, ["node"]))


def relabel_nodes(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    """Replace each ``node`` in ``column`` with its ``label``, if it has one."""
    keyed_df = df.select(F.col(column).alias("node"), F.struct("*").alias("row"))
    exprs = {name: F.col("row")[name] for name in df.columns}
    exprs[column] = F.coalesce("label", "node")
    return labels.join(keyed_df, "left").select(
        [expr.alias(name) for name, expr in exprs.items()]
    )


def _contract_graph(edges: DataFrame, seed: int) -> Lookup:
    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    lower_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), lower_hash_node.alias("label")
    )
    labels = candidates.groupBy("node").agg(
        F.min_by("label", hash_node("label")).alias("label")
    )
    return Lookup(labels, ["node"])


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    nodes = list(parents)
    columns = np.array([nodes, list(map(find_root, nodes))], np.int64)
    yield pa.record_batch(list(columns), ["node", "label"])
