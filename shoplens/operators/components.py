"""Connected components of nodes that share keys, as iterated DataFrame aggregates.

Input is a membership table ``(node, key)``: two nodes are linked when they hold
the same key, and components are taken transitively.  Pairing every two members
of a key would grow quadratically with the largest group (a shared test email,
a junk phone), so each key links its members to its smallest member only.  Keys
that a single node holds link nothing and are dropped before the loop.

The loop turns the links into stars, each centred on the smallest node of its
component.  One pass links every node's larger neighbours to its smallest one, the
next links its smaller neighbours likewise.  Both keep components intact and never
add links, and the number of rounds grows with the logarithm of the component's
size, not with its diameter.  Every round is written to the shared
checkpoint folder, which cuts the lineage and survives lost executors; the loop
ends when a round changes nothing, with no cap that could stop it early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node, component`` for every node with a key; component = smallest node id it reaches.

    Rows with a null node or key are ignored.  Keys and stars may be very large: what they are
    joined with is stored first, since adaptive execution splits a skewed partition
    (``spark.sql.adaptive.skewJoin.enabled``) only where no aggregate feeds the join directly.
    """
    members = memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).dropna()
    centres = star_centres(key_links(members)).withColumnRenamed("head", "component")
    nodes = members.select("node").distinct()
    return nodes.join(centres, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component")
    )


def key_links(members: DataFrame) -> DataFrame:
    """``node, head``: each member of a key linked to the key's smallest member."""
    heads = members.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last"))
    shared = written(heads.where("head < last").drop("last"), "shared-keys")
    return members.join(shared, "key").where("node > head").select("node", "head")


def star_centres(links: DataFrame) -> DataFrame:
    """``node, head`` for every linked node but the smallest of its component, which is ``head``.

    ``links`` holds pairs ``(node, head)`` with ``node > head``; repeated pairs do no harm.
    """
    links = written(links.select("node", "head").distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select("head", "node"))
        smallest = both.groupBy("node").agg(F.min("head").alias("low"))
        smallest = written(smallest.withColumn("low", F.least("node", "low")), "smallest-neighbours")
        larger = both.where("head > node").join(smallest, "node").select(F.col("head").alias("node"), F.col("low").alias("head"))
        larger = written(larger.where("node > head").distinct(), "larger-neighbours")
        lowest = written(larger.groupBy("node").agg(F.min("head").alias("low")), "lowest-neighbours")
        inner = larger.join(lowest, "node").where("head > low").select(F.col("head").alias("node"), F.col("low").alias("head"))
        links = written(lowest.withColumnRenamed("low", "head").union(inner).distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Number of links and a checksum of the set, to see whether a round changed anything."""
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "head")).alias("x")).first()
    return row["n"], row["x"]
