"""Distributed connected components for graphs too large for a single task or machine."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tablelearn.llm.frames import salted_join
from tablelearn.session import checkpoint, scratch_folder
from tablelearn.sources.sinks import write_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest in its component, given ``(node, root)`` edges with ``root <= node``.

    The smallest node of each component has no output row. Path lengths halve in each iteration,
    so the number of iterations is logarithmic.

    Edges are written alternately to two Parquet tables. A checkpoint would preserve Spark's size
    estimate, which every join multiplies until the estimate itself no longer fits in memory.
    """
    edges = edges.select("node", "root").filter(col("node") != col("root"))
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        for subdir in cycle(("even", "odd")):
            edges = write_parquet(edges.distinct(), f"{scratch_dir}/{subdir}")
            if _is_star_forest(edges):
                break
            edges = _compress_paths(edges)
        roots = checkpoint(edges)
    return roots


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Shorten paths while preserving the connected components.

    Each node's parent is its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and every other edge is replaced by one between the parents of its endpoints.
    """
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    joined_df = salted_join(
        salted_join(edges, parents, "node", spread_by="root"),
        parents.toDF("root", "above_root"),
        "root",
        spread_by="node",
        how="left",
        sizes=edges.groupBy("root").count(),
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above_root", "root")
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return joined_df.filter(src != dst).select(*endpoints)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_node").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter((col("roots") > 0) & (col("edges") > 1)).count() == 0
