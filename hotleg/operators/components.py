"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length. Neighbourhoods are aggregated rather than collected,
and skew joins distribute the edges of high-degree nodes, so no task gets a whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from hotleg.functions.columns import explode_records
from hotleg.operators.joins import skew_join
from hotleg.sources.storage import staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` pairs for a two-column edge list.

    The root is the minimum node in each component. Roots have no row of their own.
    """
    src, dst = edge_list.columns
    edges = staged(
        edge_list.where(col(src) != col(dst))
        .select(greatest(src, dst).alias("hub"), least(src, dst).alias("other"))
        .distinct()
    )
    while True:
        hub_stats = _aggregate_neighbours(_symmetrize_edges(edges))
        if _is_star_forest(hub_stats):
            return edges.toDF("node", "root")
        edges = staged(_small_star(_large_star(edges, hub_stats)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = col("hub"), col("other")
    return edges.select(
        explode_records([{"hub": src, "other": dst}, {"hub": dst, "other": src}])
    )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each hub with more than one edge."""
    hub_stats = edges.groupBy("hub").agg(
        F.min("other").alias("least"), count("*").alias("edges")
    )
    return staged(hub_stats.where(col("edges") > 1))


def _is_star_forest(hub_stats: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return hub_stats.where(col("least") < col("hub")).isEmpty()


def _large_star(edges: DataFrame, hub_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(col("other").alias("hub"), col("hub").alias("larger"))
    return skew_join(
        reversed_edges, hub_stats, ["hub"], "edges", spread_by="larger"
    ).select(col("larger").alias("hub"), least("hub", "least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour = coalesce("least", "other")
    new_src = when(col("other") == min_neighbour, col("hub")).otherwise(col("other"))
    return (
        skew_join(
            edges, _aggregate_neighbours(edges), ["hub"], "edges", spread_by="other"
        )
        .select(new_src.alias("hub"), min_neighbour.alias("other"))
        .distinct()
    )
