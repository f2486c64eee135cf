"""Connected components using minimum-neighbour linking and pointer doubling (based on Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from wardcast.llm.lookups import materialize_lookup
from wardcast.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes are omitted. The number of iterations is logarithmic in the component size. A node's neighbours are only
    aggregated to their minimum or streamed through a join, so no task holds a whole component in memory.
    """
    while True:
        edges_df = materialize(_canonicalize_edges(edges_df))
        observation = Observation()
        parents_df = materialize_lookup(
            _find_parents(edges_df).observe(
                observation, count_if("unsettled").alias("unsettled")
            )
        ).rows
        if not observation.get["unsettled"]:
            return parents_df.select("node", col("parent").alias("root"))
        edges_df = _contract_edges(edges_df, parents_df.drop("unsettled"))


def assign_component_ids(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Map ``nodes_df`` (node, first_id) to ``root`` and ``component_id``, the component's minimum ``first_id``."""
    members_df = nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("lowest"), count("*").alias("members")
    )
    joined_df = members_df.join(
        materialize_lookup(components_df.filter(col("members") > 1)).rows,
        "root",
        "left",
    )
    return joined_df.select(
        "node", "root", coalesce("lowest", "first_id").alias("component_id")
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        greatest(*edges_df.columns).alias("high"), least(*edges_df.columns).alias("low")
    )
    return ordered_df.filter(col("high") != col("low")).distinct()


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour as ``parent``, omitting nodes with no smaller neighbour.

    ``unsettled`` flags nodes that still have other neighbours.
    """
    neighbours_df = edges_df.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    parent = F.min("neighbour")
    has_other_neighbours = F.min("neighbour") < F.max("neighbour")
    return (
        neighbours_df.groupBy("node")
        .agg(parent.alias("parent"), has_other_neighbours.alias("unsettled"))
        .filter("parent < node")
    )


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Redirect each node-to-parent edge to the grandparent, and every other edge to the parents of its endpoints."""
    joined_df = edges_df.join(parents_df.toDF("high", "above_high"), "high").join(
        parents_df.toDF("low", "above_low"), "low", "left"
    )
    source = when(col("low") == col("above_high"), col("high")).otherwise(
        col("above_high")
    )
    return joined_df.select(
        source.alias("source"), coalesce("above_low", "low").alias("target")
    )
