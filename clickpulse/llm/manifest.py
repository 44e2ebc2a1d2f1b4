"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Every row is a leaf. The leaves of a group stand in order, and every 16
consecutive ones are hashed together, then every 16 of those, until one digest
is left: the group's. The groups' digests are hashed to the root in the same
way. A row can then be checked alone, by hashing it with the siblings in its
proof.

The siblings come from window functions: within a block of 256 rows, lag and
lead at fixed offsets fetch the neighbours, masked by the row's slot in its
run, and the first child of each run hashes the parent. No block is larger,
however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.documents import staged

FAN = 16
BLOCK = FAN * FAN  # two levels are hashed within a block
_STEPS = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row. Each value follows its length in bytes, or is ``-`` for null, so different rows never look alike."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                    for text in texts])


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to, with the siblings of its proof."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings in a proof, level by level."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda step: F.concat(step["left"], step["right"]))), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Replace ``group`` and ``order`` by ``tree``, which rises with the group, its ``size``, and the row's ``place`` in it.

    Rows are sorted in ranges and counted per range, so that a large group
    spreads over many tasks. The number ``tie`` lets equal rows spread too.
    """
    count = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["group", "order", "node", "tie"]
    stored = staged(leaves.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    ranged = staged(stored.repartitionByRange(count, *keys).sortWithinPartitions(*keys)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33))
                    .drop("order", "tie"), "sorted-leaves")
    whole = Window.partitionBy("group")
    parts = ranged.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        F.col("group").alias("part_group"), F.col("task").alias("part_task"), "first",
        F.min("first").over(whole).alias("tree"), F.sum("rows").over(whole).alias("size"),
        (F.sum("rows").over(whole.orderBy("task")) - F.col("rows")).alias("before"))
    same = (F.col("task") == F.col("part_task")) & F.col("group").eqNullSafe(F.col("part_group"))
    return ranged.join(parts, same).select(
        "row", "node", "tree", "size", (F.col("at") - F.col("first") + F.col("before")).alias("place"))


def _siblings(node: str, distance: int) -> tuple[Column, Column]:
    """The digests left and right of a node in its run, joined; nodes stand ``distance`` rows apart."""
    rows = Window.partitionBy("tree", "block").orderBy("place")
    slot = F.floor(F.col("place") / distance) % FAN
    left = [F.when(slot >= ago, F.lag(node, ago * distance).over(rows)) for ago in range(FAN - 1, 0, -1)]
    right = [F.when(slot < FAN - ahead, F.lead(node, ahead * distance).over(rows)) for ahead in range(1, FAN)]
    return F.concat_ws("", *left), F.concat_ws("", *right)


def _hash_blocks(nodes: DataFrame) -> DataFrame:
    """Two levels at once: add each node's ``steps`` to the top of its block, and on a block's first row that ``top``.

    A tree stops growing at a single node, so smaller trees take fewer steps.
    """
    first = F.col("place") % FAN == 0
    rows = Window.partitionBy("tree", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    low, high = _siblings("node", 1), _siblings("parent", FAN)
    hashed = (nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
              .withColumns({"left": low[0], "right": low[1]})
              .withColumn("parent", F.when(first, F.when(F.col("size") > 1, digest(F.col("node"), F.col("right")))
                                           .otherwise(F.col("node"))))
              .withColumns({"high_left": high[0], "high_right": high[1]}))
    above = F.last(F.when(first, F.struct(F.col("high_left").alias("left"), F.col("high_right").alias("right"))),
                   ignorenulls=True).over(rows)
    steps = F.array_compact(F.array(F.when(F.col("size") > 1, F.struct("left", "right")),
                                    F.when(F.col("size") > FAN, above)))
    top = F.when(F.col("size") > FAN, digest(F.col("parent"), F.col("high_right"))).otherwise(F.col("parent"))
    return hashed.withColumns({"steps": steps, "top": top}).drop("left", "right", "parent", "high_left", "high_right")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, then those of their blocks, up to one node per tree."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(staged(
            _hash_blocks(levels[-1]).where(F.col("place") % BLOCK == 0).select(
                F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"), "tree",
                F.col("block").alias("place")), "blocks"))
        size = -(-size // BLOCK)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Hand the ``steps`` and carried columns of each tree's top down to its leaves."""
    paths = tops
    for nodes in reversed(levels[:-1]):
        above = paths.select("tree", F.col("place").alias("block"), F.col("steps").alias("above"), *carried)
        paths = _hash_blocks(nodes).join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "above"))
    return paths


def build_manifest(docs: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id",
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Hash all rows to one root; return each row with its proof.

    Columns: ``doc`` (a struct of the row's columns, or of those in ``keep``),
    ``leaf``, ``subroot`` (its group's digest), ``root``, and ``steps``, the
    siblings to the left and right per level, from the leaf up to the root.

    Groups follow each other in the order of their UTF-8 bytes, rows in that of
    ``order``; null comes first in both. Rows that share a group and an order
    stand by their leaves, so a repeated row is a leaf of its own and the root
    does not depend on how the rows were read. A group of one row is its leaf.
    An empty table gives an empty manifest, without a root.
    """
    columns = F.struct(*[F.col(f"`{name}`") for name in (keep or docs.columns)]).alias("row")
    levels = _levels(staged(_numbered(docs.select(
        columns, F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"), leaf.alias("node"))), "places"))
    subroots = levels[-1].select(F.struct("tree", "node").alias("row"), F.lit(0).alias("group"),
                                 F.col("tree").alias("order"), "node")
    upper = _levels(staged(_numbered(subroots), "subroots"))
    root = upper[-1].select("*", F.array().cast(_STEPS).alias("steps"), F.col("node").alias("root"))
    tops = _descend(upper, root, ["root"]).select(
        "row.tree", F.lit(0).cast("bigint").alias("place"), "steps", F.col("row.node").alias("subroot"), "root")
    if len(levels) == 1:
        tops = levels[0].join(tops.drop("place"), "tree")
    return _descend(levels, tops, ["subroot", "root"]).select(
        F.col("row").alias("doc"), F.col("node").alias("leaf"), "subroot", "root", "steps")
