"""Merkle manifest of a dataset: proves for each row that it is still what it was when the manifest was made.

Each row is a leaf. The leaves of a tree are hashed in runs of ``fanout``, run by run and level by level, until one
digest is left. The digests of all trees are the leaves of one more tree, whose last digest stands for the dataset.

Every level is one self-join: a node computes the positions of its siblings and finds them by equality. The node in
slot 0 of each run then emits the parent. So no task ever holds a tree, and a level is half of the one below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.ordering import numbered
from touchline.llm.storage import stored

NO_PROOF = "cast(array() as array<struct<before:string,after:string>>)"
STORED_EVERY = 6


def leaf_digest(fields: list[str]) -> Column:
    """SHA-256 of a row's fields. Each is preceded by its length in bytes, and a null is told from any text."""
    texts = [F.col(c).cast("string") for c in fields]
    sized = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*sized), 256)


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each node with the joined digests of its siblings ``before`` and ``after`` it in its run.

    A sibling's slot is this node's, shifted around the run. With a fanout of 2 the shift is an exclusive or with 1.
    """
    found, before, after = nodes, [], []
    for shift in range(1, fanout):
        others = nodes.selectExpr("tree as _tree", f"position as _at_{shift}", f"digest as _{shift}")
        sibling = f"position - position % {fanout} + (position + {shift}) % {fanout}"
        found = found.join(others, F.expr(f"tree = _tree and {sibling} = _at_{shift}"), "left").drop("_tree")
        after.append(f"if(_at_{shift} > position, _{shift}, '')")
        before.append(f"if(_at_{shift} < position, _{shift}, '')")
    return found.selectExpr(*nodes.columns, f"concat({', '.join(before)}) as before", f"concat({', '.join(after)}) as after")


def _parents(level: DataFrame, fanout: int) -> DataFrame:
    """The level above, emitted by the nodes in slot 0. A tree that has come down to one node keeps it."""
    return level.filter(f"position % {fanout} = 0").selectExpr(
        "tree",
        f"position div {fanout} as position",
        f"(n + {fanout - 1}) div {fanout} as n",
        "if(n = 1, digest, sha2(concat(digest, after), 256)) as digest",
    )


def _climb(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels from the leaves up, each stored, and the last digest of each tree."""
    leaves = stored(leaves, "manifest-leaves")
    widest = leaves.agg(F.max("n")).first()[0] or 1
    levels, nodes = [], leaves
    while widest > 1 or not levels:
        levels.append(stored(_with_siblings(nodes, fanout), f"manifest-level-{len(levels)}"))
        nodes, widest = _parents(levels[-1], fanout), -(-widest // fanout)
    return levels, nodes


def _descend(level: DataFrame, above: DataFrame, fanout: int, *more: str) -> DataFrame:
    """Proofs of a level's nodes from those of their parents: the siblings met on the way to the root.

    ``more`` are columns of the level to keep.
    """
    parents = above.selectExpr("tree as _tree", "position as _position", "proof as _proof", "subroot", "root")
    found = level.join(parents, F.expr(f"tree = _tree and position div {fanout} = _position"))
    step = f"if(n > 1, array(struct(before, after)), {NO_PROOF})"
    return found.selectExpr("tree", "position", f"concat({step}, _proof) as proof", "subroot", "root", *more)


def _descend_all(levels: list[DataFrame], proofs: DataFrame, fanout: int) -> DataFrame:
    """Proofs of the lowest of ``levels``. Every few levels they are stored, so that no plan grows with the height."""
    for depth, level in enumerate(reversed(levels), 1):
        proofs = _descend(level, proofs, fanout)
        if depth % STORED_EVERY == 0:
            proofs = stored(proofs, "manifest-proofs")
    return proofs


@dataclass
class Manifest:
    """``leaves`` have the key of their row and their siblings. ``above`` has the proof of each node over the leaves."""

    key: str
    fields: list[str]
    fanout: int
    leaves: DataFrame
    above: DataFrame


def build_manifest(rows: DataFrame, key: str, tree: str, fields: list[str], fanout: int = 2) -> Manifest:
    """Manifest of ``rows``: one tree for each value of ``tree``, with leaves in the order of ``key``.

    ``fields`` are the columns that a leaf covers; others are ignored. A missing value of ``tree`` has a tree of its
    own, the first. Rows that repeat a key are ordered by digest, so the root does not depend on how rows are stored.
    An empty table has an empty manifest.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    digests = rows.select(F.col(key).alias("key"), named.alias("tree"), leaf_digest(fields).alias("digest"))
    levels, roots = _climb(numbered(digests, "tree", ["key", "digest"], "manifest-order"), fanout)

    subroots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    top, root = _climb(numbered(subroots, "tree", ["of"], "manifest-roots"), fanout)
    above = root.selectExpr("tree", "position", f"{NO_PROOF} as proof", "'' as subroot", "digest as root")
    above = _descend(top[0], _descend_all(top[1:], above, fanout), fanout, "of", "digest")
    above = above.selectExpr("of as tree", "0L as position", "proof", "digest as subroot", "root")
    proofs = _descend_all(levels[1:], above, fanout)
    return Manifest(key, fields, fanout, levels[0], proofs)


def check_rows(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """One row per leaf of the manifest, checked against what ``rows`` now has under its key.

    Columns: the key, ``leaf``, ``subroot`` (of its tree), ``root``, ``proof`` (siblings before and after, level by
    level), ``folded_root`` (the root that the current row leads to) and ``verified`` (whether that is the root).

    If several rows have the key, one that still has the leaf's digest verifies it. Else the least digest is folded.
    A leaf without a row has no ``folded_root`` and is not verified.
    """
    current = rows.select(F.col(manifest.key).alias("_key"), leaf_digest(manifest.fields).alias("_now"))
    current = stored(current.groupBy("_key", "_now").agg(F.lit(True).alias("_found")), "manifest-current")
    same = manifest.leaves.join(current, F.expr("key <=> _key and digest = _now"), "left").drop("_key", "_now")
    least = current.groupBy("_key").agg(F.min("_now").alias("_now"))
    leaves = same.join(least, F.expr("key <=> _key"), "left").withColumn("_now", F.when(F.col("_found"), F.col("digest")).otherwise(F.col("_now")))
    folded = F.aggregate("proof", F.col("_now"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
    return (
        _descend(leaves, manifest.above, manifest.fanout, "key", "digest", "_now")
        .select(F.col("key").alias(manifest.key), F.col("digest").alias("leaf"), "subroot", "root", "proof", folded.alias("folded_root"))
        .withColumn("verified", F.expr("folded_root <=> root"))
    )
