"""Distributed connected components.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond")
turn every component into a star around its smallest node in a logarithmic number of iterations.
Each step is an aggregation and a salted join, so no node's adjacency list is ever collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from orderloom.llm.workers import ship_package
from orderloom.operators.skew import lookup_join
from orderloom.sources.files import temporary_folder
from orderloom.sources.parquet import materialize, write_table

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has two bigint columns. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. Before each iteration, partitions of about ``links_per_task`` edges are contracted
    locally, which reduces the number of iterations without changing the result.
    """
    spark = edges_df.sparkSession
    ship_package(spark)
    valid_df = edges_df.toDF("a", "b").filter("a != b")
    current_df = valid_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    with temporary_folder(spark, "components") as folder:
        for step in count():
            written = write_table(current_df.distinct(), folder / f"links-{step}")
            n_partitions = max(1, math.ceil(written.count / links_per_task))
            partitioned_df = written.rows.repartition(n_partitions, "node", "root")
            contracted_df = partitioned_df.mapInArrow(
                _contract_partition, "node bigint, root bigint"
            )
            forest_df = write_table(contracted_df, folder / f"forest-{step}").rows
            if _is_star_forest(forest_df):
                return materialize(forest_df.distinct(), "components")
            current_df = _small_star(
                write_table(_large_star(forest_df), folder / f"large-{step}").rows
            )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_root_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = lookup_join(edges_df, min_root_df, ["root"], "left", ["node"])
    return joined_df.select(
        "node", coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_root_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    return lookup_join(edges_df, min_root_df, ["node"], "inner", ["root"]).selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    members_df = edges_df.selectExpr("explode(array(node, root)) AS member", "root")
    conflict = F.min("root") != F.max("root")
    return (
        members_df.groupBy("member")
        .agg(conflict.alias("conflict"))
        .filter("conflict")
        .isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with a star forest that has the same connected components."""
    if not (batch_list := list(batches)):
        return
    endpoints = np.stack(
        [column.to_numpy() for column in pa.concat_batches(batch_list).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    is_leaf = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
