"""A Merkle tree over the rows of a table, with a proof for every row.

Each row has a leaf digest.  In every group (a source, say) the leaves are ordered, and every three neighbours are hashed into a node
above them, until one node is left, the group's subroot; the subroots are hashed into the root in the same way.
Whoever knows the root can check a single row with its leaf and its proof: the digests that stood beside it and
beside each node above it.

Proofs are put together by pointer jumping.  Every node starts with a pointer to the node above
it and the digests on the way there.  Joining the pointers with themselves doubles their reach and
joins what lies on the way, so a tree of n rows takes about log(log(n)) joins.

Digests are SHA-256 over texts, as lower-case hexadecimal text.  A null group comes first, the others in the order of their UTF-8 bytes; in
a group a null order key comes first, and rows with equal keys are ordered by their leaf.  Equal rows have a leaf each.
An empty table has no root and gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import stored
from trendmatch.operators.ordering import with_dense_index

FANOUT = 3
_LEVELS, _TOP = 128, 64  # a node's number: its first leaf x _LEVELS + its level; above the subroots levels go on from _TOP


def leaf_digest(*columns: Column | str) -> Column:
    """The digest of some values in order: ``-`` for null, otherwise the length in bytes, a colon and the text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digits(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _climb(nodes: DataFrame, most: int, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees of ``nodes`` (``tree``, ``at``, ``n``, ``node``, ``digest``) at once, level by level.

    ``n`` is the number of a tree's nodes at this level, ``most`` the largest.  Returns the links of each level (``node``, ``up``,
    ``path``) and the top node of each tree.
    """
    links, tops = [], [nodes.filter("n = 1").select("tree", "node", "digest")]
    while most > 1:
        level, most = level + 1, -(-most // FANOUT)
        members = F.sort_array(F.collect_list(F.struct("at", "node", "digest")))
        runs = stored(nodes.filter("n > 1").groupBy("tree", "n", F.expr(f"at div {FANOUT}").alias("run")).agg(members.alias("members")),
                      "tree-runs")
        up = F.expr(f"members[0].node div {_LEVELS} * {_LEVELS} + {level}")

        def link(member: Column, i: Column) -> Column:
            sides = [F.unhex(F.array_join(F.slice("members.digest", start, F.lit(FANOUT) if size is None else size), ""))
                     for start, size in ((F.lit(1), i), (i + 2, None))]
            return F.struct(member["node"].alias("node"), up.alias("up"),
                            F.array(F.struct(sides[0].alias("left"), sides[1].alias("right"))).alias("path"))

        links.append(runs.select(F.inline(F.transform("members", link))))
        nodes = runs.select("tree", F.col("run").alias("at"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"), up.alias("node"),
                            F.sha2(F.array_join("members.digest", ""), 256).alias("digest"))
        tops.append(nodes.filter("n = 1").select("tree", "node", "digest"))
    return links, reduce(DataFrame.union, tops)


def _jump(rows: DataFrame, pointers: DataFrame) -> DataFrame:
    """Let each row point to where its target points."""
    onward = pointers.select(F.col("node").alias("via"), F.col("up").alias("next"), F.col("path").alias("onward"))
    joined = rows.join(onward, F.col("up") == F.col("via"), "left")
    return joined.withColumn("up", F.coalesce("next", "up")).withColumn(
        "path", F.when(F.col("next").isNull(), F.col("path")).otherwise(F.concat("path", "onward"))).drop("via", "next", "onward")


def with_proofs(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, which replace columns of these names.

    A proof lists, from the leaf to the root, the digests left and right of the way (``left``, ``right``; bytes, not text).
    """
    order = F.struct(F.col(group_col).alias("group"), F.col(order_col).alias("key"), F.col(leaf_col).alias("digest"))
    rows = leaves.select(F.struct("*").alias("row"), order.alias("order"))
    rows = with_dense_index(rows, ["order.group", "order.key", "order.digest"], "place", keys_may_repeat=True)
    groups = stored(rows.groupBy(F.col("order.group").alias("group")).agg(F.min("place").alias("tree"), F.count("*").alias("n")), "groups")
    most, n_groups = groups.agg(F.max("n"), F.count("*")).first()

    rows = rows.join(groups, F.col("order.group").eqNullSafe(F.col("group"))).select(
        "row", "tree", "n", (F.col("place") * _LEVELS).alias("node"), (F.col("place") - F.col("tree")).alias("at"),
        F.col("order.digest").alias("digest"))
    links, subroots = _climb(rows.drop("row"), most or 0, 0)
    height = len(links)
    subroots = stored(subroots, "subroots")
    tops = with_dense_index(subroots, ["tree"], "at").select(F.lit(0).alias("tree"), "at", F.lit(n_groups).alias("n"), "node", "digest")
    more, roots = _climb(tops, n_groups, _TOP)
    links += more
    root = roots.first()  # of one tree

    none = leaves.sparkSession.createDataFrame([], "node long, up long, path array<struct<left: binary, right: binary>>")
    pointers = reduce(DataFrame.union, links, none)
    is_leaf = F.col("node") % _LEVELS == 0
    found = rows.select("row", "tree", "node").join(pointers.filter(is_leaf), "node", "left")
    pointers, reach = pointers.filter(~is_leaf), 1
    while reach < height + len(more):
        found, reach = _jump(found, pointers), 2 * reach
        level = F.col("node") % _LEVELS  # leaves now point to these levels only, or above the subroots
        pointers = stored(_jump(pointers.filter((level % reach == 0) | (level > _TOP)), pointers), "pointers")

    subroot = subroots.select("tree", F.col("digest").alias("subroot"))
    kept = [F.col("row")[c].alias(c) for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    return found.join(subroot, "tree").select(*kept, "subroot", F.lit(root and root["digest"]).alias("root"),
                                              F.coalesce("path", F.array().cast(none.schema["path"].dataType)).alias("proof"))


def proof_digest(proof: Column | str) -> Column:
    """The digest of all digests in a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: _digits(F.concat(step["left"], step["right"]))), ""), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and a proof lead to; the row is as it was if this is the known root."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(_digits(step["left"]), below, _digits(step["right"])), 256))
