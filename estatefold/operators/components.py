"""Connected components of the address-to-MLS link graph.

Uses the Large-Star / Small-Star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014), which needs O(log^2 n)
rounds. Every step is a min-aggregation or a join on a node id: no step
collects a node's neighbours into one row or emits all pairs of a group, so a
node linked to a third of the graph costs an aggregation, not a quadratic
blow-up. Each round's edge set is checkpointed to the shared folder, which
cuts lineage and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatefold.session import checkpoint_root


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    # Each node u links every larger neighbour to the smallest node of u's neighbourhood.
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return e.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    # Each node u links itself and its smaller neighbours to the smallest of them.
    smaller = e.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = smaller.join(m, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    own = m.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v"))
    return moved.unionByName(own)


def _signature(e: DataFrame) -> tuple[int, int]:
    row = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return int(row[0]), int(row[1] or 0)


def min_label_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has long columns u and v. Returns (node, label) for every node
    that has at least one edge.
    """
    checkpoint_root(edges.sparkSession)
    e = _symmetric(edges).where(F.col("u") != F.col("v")).distinct().checkpoint(eager=True)
    previous = _signature(e)
    for _ in range(max_rounds):
        e = _symmetric(_large_star(e)).distinct()
        e = _symmetric(_small_star(e)).distinct().checkpoint(eager=True)
        current = _signature(e)
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return e.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("label"))


def address_mls_components(address: DataFrame, address_mls: DataFrame) -> DataFrame:
    """Per address: the smallest address_id tied to it through shared MLS ids, and the count.

    MLS nodes are shifted above every address id, so the smallest node of a
    component is always one of its addresses.
    """
    shift = address_mls.agg(F.max("address_id")).scalar()
    edges = address_mls.select(
        F.col("address_id").alias("u"), (F.col("mls_key") + shift).alias("v")
    )
    labels = min_label_components(edges).where(F.col("node") <= shift)
    per_address = address.select("address_id").join(
        labels.select(F.col("node").alias("address_id"), "label"), "address_id", "left"
    ).select("address_id", F.coalesce("label", "address_id").alias("component_id"))
    sizes = per_address.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_addresses"))
    return per_address.join(sizes, "component_id").select(
        "address_id", "component_id", "component_addresses"
    )
