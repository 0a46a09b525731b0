"""Merkle manifest of a dataset: one root digest that vouches for every document.

Each document is a leaf, the hash of its columns.  The leaves of one language, in the order
of their ids, form a tree whose nodes have up to `ARITY` children; the roots of these trees
are the leaves of a last one, whose root stands for the whole dataset.

Proofs are made as one multiproof for each block of consecutive leaves (the octopus
algorithm): the block works out which nodes outside of it its proofs need, each of them
once, fetches these with a single join, derives the nodes inside by itself, and expands the
proofs of its documents locally.  A block has at most `ARITY ** HEIGHT` leaves, whatever
share of the documents a language has, and texts leave their partition only as digests.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.stored import stored
from sentiflow.operators.ranking import rank_rows

ARITY = 8
HEIGHT = 4        # levels of a tree that a block holds
TOP = -1          # number of the tree over the roots of all languages

BLOCKS = "tree long, block long, first long, last long, leaves long, trees long, digest string"
WANTED = "tree long, block long, node_tree long, level int, place long"
PROOFS = ("doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
          "folded_root string, verified boolean")


def _hash(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _above(size: int) -> int:
    return -(-size // ARITY)


def _parents(nodes: list[str]) -> list[str]:
    return [_hash(nodes[k:k + ARITY]) for k in range(0, len(nodes), ARITY)]


def missing(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """(level, place) of the nodes that the proofs of leaves `first` to `last` need from outside."""
    found, level = [], 0
    while size > 1:
        start, end = first - first % ARITY, min(last - last % ARITY + ARITY, size)
        found += [(level, k) for k in (*range(start, first), *range(last + 1, end))]
        first, last, size, level = first // ARITY, last // ARITY, _above(size), level + 1
    return found


class Multiproof:
    """The part of a tree that leads from consecutive leaves to its root."""

    def __init__(self, first: int, leaves: list[str], size: int, fetched: dict[tuple[int, int], str]):
        self.levels = []
        nodes = leaves
        while size > 1:
            last = first + len(nodes) - 1
            start, end = first - first % ARITY, min(last - last % ARITY + ARITY, size)
            level = len(self.levels)
            nodes = ([fetched[level, k] for k in range(start, first)] + nodes
                     + [fetched[level, k] for k in range(last + 1, end)])
            self.levels.append((start, nodes))
            nodes, first, size = _parents(nodes), start // ARITY, _above(size)
        self.root = nodes[0]

    def fold(self, place: int, digest: str) -> tuple[list[str], str]:
        """The siblings on the way from the leaf at `place` to the root, and the root that `digest` gives."""
        siblings = []
        for start, nodes in self.levels:
            own = (place - start) % ARITY
            run = nodes[place - start - own:place - start - own + ARITY]
            siblings += run[:own] + run[own + 1:]
            run[own] = digest
            digest, place = _hash(run), place // ARITY
        return siblings, digest


def leaf_digest(*columns: Column) -> Column:
    """Hash of the columns, each `-` if null, else its length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(c), F.lit(":"), c))
                             for c in texts]), 256)


def _climb(nodes: DataFrame, largest: int) -> DataFrame:
    """`nodes` with all levels above them; `largest` is the most nodes that a tree has."""
    levels = [nodes]
    while largest > 1:
        child = F.struct("place", "digest")
        ordered = F.transform(F.array_sort(F.collect_list(child)), lambda c: c["digest"])
        nodes = stored(nodes.where("size > 1")
                       .groupBy("tree", (F.col("level") + 1).alias("level"), F.expr(f"place div {ARITY}").alias("place"),
                                F.ceil(F.col("size") / ARITY).alias("size"))
                       .agg(F.sha2(F.array_join(ordered, ""), 256).alias("digest")), "nodes")
        levels.append(nodes)
        largest = _above(largest)
    for level in levels[1:]:
        levels[0] = levels[0].unionByName(level)
    return levels[0]


def _block_root(rows: pd.DataFrame, height: int) -> pd.DataFrame:
    rows = rows.sort_values("place")
    nodes, size = rows.leaf.tolist(), int(rows.leaves.iat[0])
    for _ in range(height):
        if size > 1:
            nodes, size = _parents(nodes), _above(size)
    head = rows.iloc[0]
    return pd.DataFrame([(head.tree, head.block, head.place, rows.place.iat[-1], head.leaves, head.trees, nodes[0])],
                        columns=["tree", "block", "first", "last", "leaves", "trees", "digest"])


def _wanted(batches):
    """Coordinates of all nodes that each block must fetch."""
    for blocks in batches:
        rows = []
        for b in blocks.itertuples():
            rows += [(b.tree, b.block, b.tree, *at) for at in missing(b.first, b.last, b.leaves)]
            rows += [(b.tree, b.block, TOP, *at) for at in missing(b.tree, b.tree, b.trees)]
        yield pd.DataFrame(rows, columns=["tree", "block", "node_tree", "level", "place"])


def _expand(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Every document's proof, and the root that its text as received leads to."""
    rows = rows.sort_values("place")
    fetched = {n: {} for n in (True, False)}
    for n in nodes.itertuples():
        fetched[n.node_tree == TOP][n.level, n.place] = n.digest
    head = rows.iloc[0]
    own = Multiproof(int(head.place), rows.leaf.tolist(), int(head.leaves), fetched[False])
    top = Multiproof(int(head.tree), [own.root], int(head.trees), fetched[True])
    found = []
    for place, received in zip(rows.place.tolist(), rows.received.tolist()):
        below, folded = own.fold(place, received)
        above, folded = top.fold(int(head.tree), folded)
        found.append((_hash(below + above), folded, folded == top.root))
    proofs, folded, same = zip(*found)
    return pd.DataFrame({"doc_id": rows.doc_id, "leaf": rows.leaf, "subroot": own.root,
                         "root": top.root, "proof_sha256": proofs, "folded_root": folded, "verified": same})


def checked_manifest(docs: DataFrame, received: str = "text", height: int = HEIGHT) -> DataFrame:
    """Proof of every document, and whether the text in column `received` still matches the root.

    Returns doc_id, leaf, subroot (root of its language), root, proof_sha256 (hash of the
    proof's digests), folded_root (what the received text leads to) and verified.  Null
    languages and null ids come first, equal ids are ordered by their leaves; an empty table
    has no rows.  Columns other than doc_id, source, lang, n_chars, text and `received` are ignored.
    """
    text = docs[received].cast("string")
    rest = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = stored(docs.select(docs.lang.alias("lang"), docs.doc_id.cast("long").alias("doc_id"),
                                leaf_digest(*rest, docs.text).alias("leaf"),
                                leaf_digest(*rest, text).alias("received")), "leaves")
    ranked = rank_rows(leaves, [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.col("leaf"),
                                F.col("received")], "position")
    langs = stored(ranked.groupBy("lang").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("leaves")),
                   "languages")
    trees, largest = langs.agg(F.count(F.lit(1)), F.coalesce(F.max("leaves"), F.lit(0))).first()
    langs = rank_rows(langs, [F.col("start")], "tree").select(
        F.col("lang").alias("of"), "start", "leaves", (F.col("tree") - 1).alias("tree"))
    place, span = F.col("position") - F.col("start"), ARITY ** height
    numbered = stored(
        ranked.join(langs, ranked.lang.eqNullSafe(langs.of))
        .select("tree", "leaves", F.lit(trees).cast("long").alias("trees"), place.alias("place"),
                F.floor(place / span).alias("block"), F.col("doc_id").cast("string").alias("doc_id"), "leaf", "received"), "numbered")

    blocks = stored(numbered.drop("doc_id", "received").groupBy("tree", "block")
                    .applyInPandas(lambda rows: _block_root(rows, height), BLOCKS), "blocks")
    nodes = _climb(blocks.select("tree", F.lit(height).alias("level"), F.col("block").alias("place"),
                                 F.ceil(F.col("leaves") / span).alias("size"), "digest"), -(-largest // span))
    subroots = nodes.where("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
        F.lit(trees).cast("long").alias("size"), "digest")
    nodes = nodes.unionByName(_climb(stored(subroots, "subroots"), trees)).select(
        F.col("tree").alias("node_tree"), "level", "place", "digest")
    fetched = blocks.mapInPandas(_wanted, WANTED).join(nodes, ["node_tree", "level", "place"])
    return (numbered.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
            .applyInPandas(_expand, PROOFS).withColumn("doc_id", F.col("doc_id").cast("long")))
