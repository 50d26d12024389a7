"""Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Every row is a leaf. The leaves of a group (here: a language) are ordered and
hashed ``fanout`` at a time, level by level, to the group's subroot; the subroots are
hashed the same way to the root. Whoever holds the root can check a single row
with its proof, the hashes beside its path.

A level is one aggregation. Conditional aggregates spread the children of each
parent over ``fanout`` slot columns. All slots joined and hashed give the parent;
all but one are the siblings in the proof of the child in that slot. A parent has
at most ``fanout`` children, so no task depends on the size of a group. Proofs are
then handed down from the root, again one level at a time.

Hashes are lower-case hexadecimal SHA-256 and are joined as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.llm.common import written

FANOUT = 2
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def field_text(value: Column) -> Column:
    """A field as UTF-8 length, colon and value, or ``-`` if it is NULL.

    The length keeps neighbouring fields apart.
    """
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row's fields in the given order."""
    return F.sha2(F.concat(*[field_text(f) for f in fields]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """Hash of all siblings of a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""),
                  256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Store the rows with their place in their group (``_at``) and its size (``_size``).

    Rows are sorted by ranges and numbered within each; the rows that earlier
    ranges hold of a group are added. Equal rows may be spread over ranges.
    """
    keys = [group, *order, "_spread"]
    ranged = (rows.withColumn("_spread", F.monotonically_increasing_id())
              .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_spread"))
    stored = written(ranged.withColumns({"_part": F.spark_partition_id(),
                                         "_row": F.monotonically_increasing_id()}), "manifest")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    offsets = written(counts.select(
        group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
        .alias("_shift"), F.sum("_n").over(Window.partitionBy(group)).alias("_size")), "manifest")
    return (stored.join(offsets, [group, "_part"])
            .withColumn("_at", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift"))


def _parents(nodes: DataFrame, group: str, node: str, fanout: int) -> DataFrame:
    """One level up: parents with their children in slot columns ``_0``, ``_1``, ...

    Groups that are down to one node are finished and left out.
    """
    slots = [F.max(F.when(F.col("_at") % fanout == s, F.col(node))).alias(f"_{s}")
             for s in range(fanout)]
    up = nodes.where(F.col("_size") > 1).groupBy(
        group, F.expr(f"_at div {fanout}").alias("_at"), F.ceil(F.col("_size") / fanout).alias("_size"))
    return up.agg(*slots).withColumn("_node", F.sha2(
        F.concat_ws("", *[f"_{s}" for s in range(fanout)]), 256))


def _with_proof(nodes: DataFrame, parents: DataFrame | None, group: str, fanout: int) -> DataFrame:
    """Add ``_proof``: the siblings in the parent's other slots, then the parent's own proof."""
    if parents is None:
        return nodes.withColumn("_proof", F.expr("cast(array() as array<struct<before:string,after:string>>)"))

    def joined(slots: range) -> Column:
        return F.concat_ws("", *[f"_up._{s}" for s in slots])

    step = reduce(lambda other, s: other.when(F.col("_at") % fanout == s, F.struct(
        joined(range(s)).alias("before"), joined(range(s + 1, fanout)).alias("after"))),
        range(fanout), F.when(F.lit(False), None))
    up = parents.select(group, F.col("_at").alias("_parent"), F.struct(
        *[f"_{s}" for s in range(fanout)], "_proof").alias("_up"))
    proof = F.when(F.col("_up").isNull(), F.array()).otherwise(
        F.concat(F.array(step), F.col("_up._proof")))
    return (nodes.withColumn("_parent", F.expr(f"_at div {fanout}")).join(up, [group, "_parent"], "left")
            .withColumn("_proof", proof).drop("_parent", "_up"))


def _tree(nodes: DataFrame, group: str, node: str, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Roots (group, ``_node``) of all groups, and the nodes with their proofs."""
    levels = []
    roots = nodes.where(F.col("_size") == 1).select(group, F.col(node).alias("_node"))
    size = nodes.agg(F.max("_size")).first()[0] or 0
    below, name = nodes, node
    while size > 1:
        levels.append(written(_parents(below, group, name, fanout), "manifest"))
        below, name, size = levels[-1], "_node", -(-size // fanout)
        roots = roots.union(below.where(F.col("_size") == 1).select(group, "_node"))
    above = None
    for level in reversed(levels):
        above = _with_proof(level, above, group, fanout)
    return roots, _with_proof(nodes, above, group, fanout)


def build_manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id",
                   fanout: int = FANOUT) -> DataFrame:
    """Add subroot, root and proof to rows that have a ``leaf`` hash.

    Leaves of a group ascend by ``order``, then by hash; groups ascend by name in
    UTF-8, NULL first. Of the last children of a level there may be fewer than
    ``fanout``, even one; they are hashed all the same. A single leaf or subroot is its
    own root. ``proof`` lists the siblings (before, after) on each level upwards.

    Repeated rows are leaves of their own. An empty table gives no rows. Existing
    columns named subroot, root or proof are replaced; others stay.
    """
    if fanout < 2:
        raise ValueError("a parent needs room for two children")
    leaves = leaves.drop("subroot", "root", "proof")
    named = leaves.withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")))
    nodes = _numbered(named, "_group", [order, "leaf"])
    subroots, proofs = _tree(nodes, "_group", "leaf", fanout)
    groups = _numbered(subroots.withColumn("_all", F.lit(0)), "_all", ["_group"])
    root, upper = _tree(groups, "_all", "_node", fanout)
    top = written(upper.join(root.withColumnRenamed("_node", "root"), "_all").select(
        "_group", F.col("_node").alias("subroot"), "root", F.col("_proof").alias("_upper")), "manifest")
    return proofs.join(top, "_group").select(
        *leaves.columns, "subroot", "root", F.concat("_proof", "_upper").alias("proof"))


def document_leaves(docs: DataFrame) -> DataFrame:
    """doc_id, lang and leaf hash of every document, ready for ``build_manifest``."""
    return docs.select("doc_id", "lang", leaf_hash(*[F.col(f) for f in DOCUMENT_FIELDS]).alias("leaf"))
