"""Merkle manifest of a table: one digest that stands for every row, with a proof per row.

Each row is a leaf.  The leaves of a group (say, a language) form a tree in which
up to eight neighbours share a parent; the groups' roots form one more such tree,
whose root stands for the whole table.

Proofs are built by pointer jumping.  At first each node knows the siblings that
its parent needs besides it.  Joining the nodes with themselves hands each one what
its ancestor knows, so the distance covered doubles with every join, and a tree
of any height takes a handful of them.  Where many nodes share one ancestor, copies
of the ancestor are dealt out among them, so no join key is hot.

NULL values, empty texts and repeated rows are hashed like any others; rows of one
group with the same order values are placed by their digest.  An empty table has no
root and gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import saved
from stratus.operators.ids import dense_ids

WIDTH_BITS = 3  # a node has up to 2**3 children
NEAR = 3  # an ancestor at most this many levels up serves at most 512 nodes
_STEP = "struct<before:binary,after:binary>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as its UTF-8 length, a colon and its text; NULL is a hyphen."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, values)), 256))


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _combined(digests: Column) -> Column:
    """The digest of concatenated digests, which are hashed as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.size(F.filter(F.array(*[F.lit(1 << (WIDTH_BITS * i)) for i in range(21)]), lambda most: most < leaves))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Children (tree, at, height, digest, step) with the digest of their parent."""
    parent = F.shiftright("at", WIDTH_BITS).alias("parent")
    runs = nodes.groupBy("tree", parent).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("run"), F.first("height").alias("height"))
    digests = F.transform("run", lambda child: child["digest"])
    runs = runs.select("tree", "parent", "height", digests.alias("run"))

    def joined(part: Column) -> Column:
        return F.aggregate(part, F.lit(b""), lambda done, digest: F.concat(done, digest))

    steps = F.transform("run", lambda digest, i: F.struct(digest.alias("digest"), F.struct(
        joined(F.slice("run", F.lit(1), i)).alias("before"),
        joined(F.slice("run", i + 2, F.size("run"))).alias("after")).alias("step")))
    whole = _combined(joined(F.col("run"))).alias("parent_digest")
    return runs.select("tree", "parent", "height", whole, F.posexplode(steps).alias("i", "child")).select(
        "tree", (F.shiftleft("parent", WIDTH_BITS) + F.col("i")).alias("at"), "height", "child.*", "parent", "parent_digest")


def _jump(nodes: DataFrame, distance: int) -> DataFrame:
    """Append to each unfinished path, which covers ``distance`` levels, the path of the ancestor there."""
    far = distance > NEAR
    shift = WIDTH_BITS * (distance - NEAR if far else distance)
    target = F.when(F.col("level") + distance < F.col("height"), F.col("level") + distance)
    copies = F.shiftleft("at", WIDTH_BITS * NEAR)
    cells = F.explode(F.sequence(copies, copies + (1 << WIDTH_BITS * NEAR) - 1)) if far else F.col("at")
    above = nodes.where(F.col("level") > distance).select("tree", F.col("level").alias("target"), cells.alias("cell"), F.col("path").alias("rest"))
    below = nodes.withColumn("target", target).withColumn("cell", F.shiftright("at", shift))
    path = F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
    return below.join(above, ["tree", "target", "cell"], "left").select("tree", "level", "at", "height", path.alias("path"))


def prove(leaves: DataFrame) -> DataFrame:
    """(tree, at, path, root) for leaves (tree, at, leaves, digest), ``leaves`` being the size of the tree.

    ``at`` counts the leaves of a tree from 0.  ``path`` lists, from the leaf up,
    the digests that stand before and after the node in its run.
    """
    level = 0
    current = leaves.select("tree", "at", _height(F.col("leaves")).alias("height"), "digest")
    roots = [current.where("height = 0").select("tree", F.col("digest").alias("root"))]
    levels = []
    top = current.agg(F.max("height")).first()[0] or 0
    while level < top:
        linked = saved(_with_parents(current.where(F.col("height") > level)), "merkle_level")
        levels.append(linked.select("tree", F.lit(level).alias("level"), "at", "height", F.array("step").alias("path")))
        current = linked.where(F.col("at") % (1 << WIDTH_BITS) == 0).select(
            "tree", F.col("parent").alias("at"), "height", F.col("parent_digest").alias("digest"))
        level += 1
        roots.append(current.where(F.col("height") == level).select("tree", F.col("digest").alias("root")))
    root = roots[0]
    for more in roots[1:]:
        root = root.unionByName(more)
    root = saved(root, "merkle_roots")
    none = F.lit(None).cast(f"array<{_STEP}>")
    if not levels:
        return leaves.join(root, "tree").select("tree", "at", F.coalesce(none, F.array().cast(f"array<{_STEP}>")).alias("path"), "root")
    # The nodes above the leaves jump; a leaf then goes on from its parent.
    inner, distance = None, 1
    for nodes in levels[1:]:
        inner = nodes if inner is None else inner.unionByName(nodes)
    while inner is not None and distance < top - 1:
        inner, distance = saved(_jump(inner, distance), "merkle_paths"), 2 * distance
    first = levels[0].withColumn("parent", F.shiftright("at", WIDTH_BITS))
    if inner is not None:
        parents = inner.where("level = 1").select("tree", F.col("at").alias("parent"), F.col("path").alias("rest"))
        first = first.join(parents, ["tree", "parent"], "left")
    else:
        first = first.withColumn("rest", none)
    empty = F.array().cast(f"array<{_STEP}>")
    paths = first.select("tree", "at", F.concat("path", F.coalesce("rest", empty)).alias("path"))
    alone = leaves.where("leaves = 1").select("tree", "at", empty.alias("path"))
    return paths.unionByName(alone).join(root, "tree")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row within its ``tree``, and ``leaves``, the size of the tree."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = dense_ids(rows, ["tree", *order], start_after=0, partitions=partitions, id_col="place")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("leaves"))
    return saved(placed.join(trees, "tree").withColumn("at", F.col("place") - F.col("first")).drop("first", "place"), "merkle_leaves")


def manifest(rows: DataFrame, digest: Column, group: Column, order: Column, carry: dict[str, Column] | None = None) -> DataFrame:
    """Every row with its ``leaf``, the ``subroot`` of its group, the table's ``root`` and its ``path``.

    ``order`` sorts the rows of a group; groups are sorted by their text, NULL first.
    ``carry`` names further columns to keep.
    """
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-"))  # a hyphen sorts before "="
    carry = {f"carried_{name}": value for name, value in (carry or {}).items()}
    leaves = rows.select(tree.alias("tree"), order.alias("order"), digest.alias("digest"), *[v.alias(n) for n, v in carry.items()])
    leaves = _numbered(leaves, ["order", "digest"])
    within = prove(leaves)
    subroots = saved(within.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest")), "merkle_subroots")
    subroots = _numbered(subroots, ["group"])
    above = saved(prove(subroots).join(subroots, ["tree", "at"]).select(
        F.col("group").alias("tree"), F.col("path").alias("upper"), F.col("root").alias("whole")), "merkle_groups")
    return (
        leaves.join(within, ["tree", "at"]).join(above, "tree")
        .select(F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
                F.concat("path", "upper").alias("path"), *[F.col(n).alias(n.removeprefix("carried_")) for n in carry])
    )


def siblings(path: Column) -> Column:
    """All digests of a path, from the leaf up and from left to right."""
    return F.aggregate(path, F.lit(b""), lambda done, step: F.concat(done, step["before"], step["after"]))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; another root than the table's shows a changed row."""
    return F.aggregate(path, leaf, lambda node, step: _combined(F.concat(step["before"], node, step["after"])))
