"""Connected components using alternating small-star and large-star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from tickerloom.llm.workspace import Workspace
from tickerloom.operators.joins import salted_join


def _min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    return links.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = salted_join(
        links, _min_neighbours(links, "high"), ["high"], ["low"], "inner"
    )
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        relinked_node.alias("high"), col("least").alias("low")
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = salted_join(links, _min_neighbours(links, "low"), ["low"], ["high"])
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Find connected components from an edge list of ids with `high` > `low`.

    Returns each `node` that is connected to a smaller one, with the minimum id in its component as `component`.

    The number of iterations is logarithmic in the size of the largest component, and the edge count never grows. Each
    iteration is written to the shared workspace, and high-degree nodes are salted across tasks.
    """
    workspace = Workspace(links.sparkSession)
    links = workspace.write("step-0", links.select("high", "low").distinct())
    for step in count(1):
        if step % 2 and _has_converged(links):
            return links.toDF("node", "component")
        links = workspace.write(
            f"step-{step}", (_small_star if step % 2 else _large_star)(links)
        )
        workspace.release(f"step-{step - 1}")
