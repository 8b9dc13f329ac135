"""Connected components of name graphs.

``connected_components`` alternates two steps on an edge list until it stands still:
every node hands the smallest node it knows of to its larger neighbours, then to its
smaller ones.  Both keep the components as they are and shrink the graph towards stars
around each component's smallest node, in a number of rounds that grows with the
logarithm of the component's size, also for long chains.  Each round is a grouped
``min`` (partially aggregated before the shuffle) and a join back; edges are
written to the session's checkpoint folder, so a lost executor only repeats the current
round.

Dense groups are never expanded into all their pairs: nodes that are mutually
linked (the keys one substitution apart, the contractors of one contract) are
all connected to one shared hub node instead.  Hub ids start with ``~``, which
sorts after every key character, so a component's smallest id is a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.keys import name_key
from procura.session import materialize

HUB = "~"


def _hand_on(edges: DataFrame) -> DataFrame:
    """Link every neighbour ``v`` of ``u`` to the smallest of ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of an undirected edge list ``(src, dst)`` that
    has an edge to another; ``label`` is the smallest node id of the node's component."""
    both = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    stars, before = materialize(both.where("u > v").distinct()), None
    while True:
        # Each edge runs from its larger node u to its smaller one v.
        either_way = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _hand_on(either_way).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        told = _hand_on(larger)
        smaller = told.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        stars = materialize(smaller.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u > v").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    # The smallest nodes have no edge of their own.
    return stars.select(F.explode(F.array("u", "v")).alias("node"), F.col("v").alias("label")).distinct()


def _without(position: Column) -> Column:
    """The key without the character at a position from 1; the whole key for 0."""
    return F.when(position == 0, F.col("key")).otherwise(
        F.concat(F.substring("key", F.lit(1), position - 1), F.substring("key", position + 1, F.length("key")))
    )


def _near_others(keys: DataFrame) -> DataFrame:
    """Keys and positions whose deletion another key shares, or is.

    Most deletions are one key's alone and link nothing.  They are told by hashes, so that
    only those left are written out as text; a chance collision merely leaves one more.
    """
    places = F.sequence(F.lit(0), F.length("key"))
    marks = F.array_distinct(F.transform(places, lambda i: F.xxhash64(_without(i))))
    shared = keys.select(F.explode(marks).alias("mark")).groupBy("mark").agg(F.count("*").alias("keys")).where("keys > 1")
    each = keys.select("key", F.explode(places).alias("i")).select("key", "i", F.xxhash64(_without(F.col("i"))).alias("mark"))
    return each.where("i > 0").join(shared, "mark", "left_semi").select("key", "i")


def _substitution_hubs(places: DataFrame) -> DataFrame:
    """Edges from each key to the hubs of its one-position deletions."""
    deleted = _without(F.col("i"))
    return places.select(
        F.col("key").alias("src"),
        F.concat(F.lit(HUB), F.col("i").cast("string"), F.lit("|"), deleted).alias("dst"),
        deleted.alias("deleted"),
    )


def one_edit_edges(keys: DataFrame) -> DataFrame:
    """Edges linking distinct keys one insertion, deletion or substitution apart.

    Substitutions go through hubs (deleted string, position); an insertion or
    deletion links a key directly to the key equal to one of its deletions, at
    most one edge per key and position.
    """
    subs = _substitution_hubs(materialize(_near_others(keys)))
    indel = subs.join(keys.select(F.col("key").alias("deleted")), on="deleted", how="inner").select(
        "src", F.col("deleted").alias("dst")
    )
    return subs.select("src", "dst").unionByName(indel)


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def name_variant_clusters(df: DataFrame, min_length: int = 8) -> DataFrame:
    """Contractor keys one edit apart, clustered transitively."""
    key = F.col("normalized_Contractors")
    rows = materialize(df.where(_nonempty(key)).groupBy(key.alias("key")).agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    keys = rows.where(F.length("key") >= min_length).select("key")
    labels = connected_components(one_edit_edges(keys))
    members = labels.where(~F.col("node").startswith(HUB)).select(F.col("node").alias("name_key"), F.col("label").alias("cluster_id"))
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return (
        members.join(sizes, on="cluster_id")
        .where(F.col("size") >= 2)
        .join(rows.withColumnRenamed("key", "name_key"), on="name_key")
        .select("name_key", "cluster_id", "size", "rows")
    )


def co_contractor_components(df: DataFrame, separator: str = "; ") -> DataFrame:
    """Contractors linked by sharing a row or a contract id, as components."""
    names = df.select(
        "ContractId",
        "Contractors",
        F.explode(F.split(F.col("Contractors"), F.lit(separator).cast("string"), -1)).alias("name"),
    ).where(F.col("Contractors").isNotNull())
    keyed = names.select("ContractId", "Contractors", name_key(F.col("name")).alias("key")).where(F.col("key") != "")
    hub = F.when(
        F.col("ContractId").isNotNull(), F.concat(F.lit(HUB + "c"), F.col("ContractId").cast("string"))
    ).otherwise(F.concat(F.lit(HUB + "r"), F.col("Contractors")))
    edges = keyed.select(F.col("key").alias("src"), hub.alias("dst")).distinct()
    # Most contracts have one contractor and link nothing.
    shared = edges.groupBy("dst").agg(F.count("*").alias("keys")).where("keys > 1")
    labels = connected_components(edges.join(shared, "dst", "left_semi").select("src", "dst"))
    members = labels.where(~F.col("node").startswith(HUB)).select(
        F.col("node").alias("name_key"), F.col("label").alias("component_id")
    )
    sizes = members.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    contracts = keyed.groupBy(F.col("key").alias("name_key")).agg(
        F.count_distinct("ContractId").cast("bigint").alias("contracts")
    )
    return (
        members.join(sizes, on="component_id")
        .where(F.col("size") >= 2)
        .join(contracts, on="name_key", how="left")
        .select("name_key", "component_id", "size", F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"))
    )
