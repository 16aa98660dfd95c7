"""A Merkle manifest of a corpus that tells which documents changed, by resuming stored hash states.

Documents are leaves of one tree for each language, and the trees' roots are the leaves of the tree above them. A
parent's digest is the SHA-256 of its two children's. Each parent keeps a copy of its hash state from before each child, so a
changed child needs that state, its own new digest and what stands to its right; what stands to its left isn't hashed again.

A tree is built in groups of 2 ** ``levels`` neighbours, each within one task. The groups' digests are the leaves of the next
layer, so every layer is 2 ** ``levels`` times smaller, and no task holds more than a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, size long, digest string"
STEPS = "array<struct<left:string,right:string>>"


def row_digest(row: str, fields: Iterable[str] = FIELDS) -> Column:
    """SHA-256 of the fields of the struct column ``row``, each as its number of bytes, a colon and its value, or ``-`` for null."""
    texts = [F.col(f"{row}.{f}").cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Subtree:
    """A tree over some digests: all nodes level by level, and for each the state of its parent's hash from before it."""

    def __init__(self, digests: Iterable[str], levels: int):
        self.nodes, self.states = [[d.encode() for d in digests]], []
        for _ in range(levels):
            below, parents, states = self.nodes[-1], [], []
            for i in range(0, len(below), 2):
                state = hashlib.sha256()
                for child in below[i : i + 2]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.nodes.append(parents)
            self.states.append(states)

    def folded(self, i: int, digest: bytes) -> bytes:
        """The top digest if leaf ``i`` were ``digest``."""
        for nodes, states in zip(self.nodes, self.states, strict=False):
            state = states[i].copy()
            state.update(digest)
            if i % 2 == 0 and i + 1 < len(nodes):
                state.update(nodes[i + 1])
            digest, i = state.hexdigest().encode(), i // 2
        return digest

    def siblings(self, i: int) -> list[tuple[bytes | None, bytes | None]]:
        """What stands to the left and to the right of leaf ``i`` and of each node above it, below their common parent."""
        found = []
        for nodes in self.nodes[:-1]:
            found.append((nodes[i - 1], None) if i % 2 else (None, nodes[i + 1] if i + 1 < len(nodes) else None))
            i //= 2
        return found


def subtree(group: pd.DataFrame, levels: int) -> Subtree:
    """The tree over one group. It ends at one node if the group is all of its tree, else at the height that all groups share."""
    return Subtree(group["digest"], min(levels, (int(group["size"].iloc[0]) - 1).bit_length()))


def top(group: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The node above a group, as a leaf of the next layer."""
    group = group.sort_values("place")
    first = group.iloc[0]
    size = (int(first["size"]) - 1 >> levels) + 1
    return pd.DataFrame({"tree": [first["tree"]], "place": [int(first["place"]) >> levels], "size": [size], "digest": [subtree(group, levels).nodes[-1][0].decode()]})


def ways_up(group: pd.DataFrame, levels: int) -> pd.DataFrame:
    """For each node of a group what stands beside it and the nodes above it, up to the group's top."""
    group = group.sort_values("place")
    tree, text = subtree(group, levels), lambda x: x and x.decode()
    steps = [[{"left": text(a), "right": text(b)} for a, b in tree.siblings(i)] for i in range(len(group))]
    return pd.DataFrame({"tree": group["tree"], "place": group["place"], "steps": steps})


def checked_leaves(group: pd.DataFrame, levels: int) -> pd.DataFrame:
    """For each leaf of a group the digest of its siblings up to the root, and the root that its present digest leads to."""
    group = group.sort_values("place")
    tree, above = subtree(group, levels), group["way"].iloc[0]
    beside = b"".join((s["left"] or s["right"] or "").encode() for s in above)
    states = [(hashlib.sha256((s["left"] or "").encode()), (s["right"] or "").encode()) for s in above]
    proofs, roots = [], []
    for i, found in enumerate(group["found"]):
        proofs.append(hashlib.sha256(b"".join(a or b or b"" for a, b in tree.siblings(i)) + beside).hexdigest())
        if found is None:
            roots.append(None)
            continue
        digest = tree.folded(i, found.encode())
        for before, right in states:
            state = before.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        roots.append(digest.decode())
    same = group[["doc_id", "digest", "subroot", "root"]].rename(columns={"digest": "leaf"})
    return same.assign(proof_sha256=proofs, folded_root=roots, verified=[a == b for a, b in zip(roots, group["root"], strict=True)])


def placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, and the tree's ``size``. No task needs to hold a whole tree."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("slice", F.shiftright("at", 33)), name)
    slices = ordered.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = slices.select("tree", "slice", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(slices, ["tree", "slice"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "slice", "shift")


def group_of(levels: int) -> Column:
    return F.shiftright("place", levels).alias("group")


def layers(leaves: DataFrame, levels: int, name: str) -> list[DataFrame]:
    """The layers of nodes over ``leaves`` (as NODE), from the tops of their groups to one root for each tree."""
    found, largest = [], leaves.agg(F.max("size")).first()[0] or 0
    while not found or largest > 1:
        below = found[-1] if found else leaves
        found.append(stored(below.groupBy("tree", group_of(levels)).applyInPandas(lambda group: top(group, levels), NODE), name))
        largest = (largest - 1 >> levels) + 1
    return found


def ways(nodes: list[DataFrame], levels: int, above: DataFrame) -> DataFrame:
    """The way from each node of the lowest layer to the root. ``above`` has that of each tree's own root: tree, way and more columns."""
    way = above.withColumn("place", F.lit(0).cast("long"))
    for layer in reversed(nodes[:-1]):
        steps = layer.groupBy("tree", group_of(levels)).applyInPandas(lambda group: ways_up(group, levels), f"tree string, place long, steps {STEPS}")
        up = way.withColumnRenamed("place", "group")
        way = steps.withColumn("group", group_of(levels)).join(up, ["tree", "group"]).withColumn("way", F.concat("steps", "way")).drop("steps", "group")
    return way


def checked(rows: DataFrame, levels: int = 10) -> DataFrame:
    """Whether each document still is what the manifest's root stands for.

    ``rows``: ``recorded`` and ``found``, structs of FIELDS, the document as the manifest took it in and as it is now. Returns doc_id,
    leaf (the recorded digest), subroot (of its language), root, proof_sha256 (of the digests beside its way to the root, from
    below), folded_root (the root that the present digest leads to) and verified (whether that is the root).

    Leaves ascend by doc_id, null first, then by digest. Documents without a language have a tree of their own, before the others.
    Repeated rows are leaves of their own. Where ``found`` is null, folded_root is null and the row isn't verified. No rows give no rows.
    """
    # A tree's name is never null, and sorts as the language does.
    tree = F.coalesce(F.concat(F.lit("="), "recorded.lang"), F.lit("")).alias("tree")
    found = F.when(F.col("found").isNotNull(), row_digest("found")).alias("found")
    leaves = placed(rows.select(tree, "recorded.doc_id", row_digest("recorded").alias("digest"), found), ["doc_id", "digest"], "leaves")
    node = ["tree", "place", "size", "digest"]
    lower = layers(leaves.select(*node), levels, "language-nodes")

    roots = placed(lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), F.col("digest").alias("subroot")), ["language"], "subroots")
    upper = layers(roots.withColumnRenamed("subroot", "digest").select(*node), levels, "nodes")
    top_way = upper[-1].select("tree", F.array().cast(STEPS).alias("way"), F.col("digest").alias("root"))
    all_upper = ways([roots.withColumnRenamed("subroot", "digest").select(*node), *upper], levels, top_way)
    above = roots.join(all_upper, ["tree", "place"]).select(F.col("language").alias("tree"), "way", "subroot", "root")

    way = ways(lower, levels, above).withColumnRenamed("place", "group")
    result = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.withColumn("group", group_of(levels)).join(way, ["tree", "group"]).groupBy("tree", "group").applyInPandas(lambda group: checked_leaves(group, levels), result)
