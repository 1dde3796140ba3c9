"""A Merkle manifest of a table: one digest vouches for every row, and a short proof ties a row to it.

Rows are leaves.  Each group of rows (a source) has a tree of its own in which every three neighbours share a parent,
and a last tree joins the groups.  All levels are stored as rows, one for each subtree of three levels, that name the row
above, so a recursive query can climb from every leaf at once: each step takes the siblings' digests from the row above and
folds them with the digest carried up.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators.numbering import dense_numbering
from webloom.session import TableCuts

ARITY, HEIGHT = 3, 3
#: A stored node holds a whole subtree of ``HEIGHT`` levels, so a climb takes a third of the steps.
SPAN = ARITY**HEIGHT
#: The tree over all groups; a group's own tree has its number, from 0.
TOP = -1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: ``levels`` are the digests of a subtree's levels, 64 hex digits each; ``s`` is the place on the level reached.
CLIMB = """
WITH RECURSIVE climb(leaf_id, step, tree, level, place, slot, digest, siblings) AS (
  SELECT leaf_id, 0, up.tree, up.level, up.place, slot, received, CAST(NULL AS BINARY) FROM {leaves}
  UNION ALL
  SELECT leaf_id, step + 1, up_tree, up_level, up_place, up_slot, unhex(path.h), unhex(path.siblings)
  FROM (
    SELECT leaf_id, step, up_tree, up_level, up_place, up_slot,
           aggregate(levels, named_struct('h', lower(hex(digest)), 's', slot, 'siblings', ''), (a, c) -> named_struct(
             'h', sha2(concat(substr(c, 192 * int(a.s div 3) + 1, 64 * (a.s % 3)), a.h, substr(c, 64 * a.s + 65, 128 - 64 * (a.s % 3))), 256),
             's', int(a.s div 3),
             'siblings', concat(a.siblings, substr(c, 192 * int(a.s div 3) + 1, 64 * (a.s % 3)), substr(c, 64 * a.s + 65, 128 - 64 * (a.s % 3))))) AS path
    FROM climb JOIN (
      SELECT tree AS n_tree, level AS n_level, place AS n_place, transform(levels, l -> lower(hex(l))) AS levels,
             up.tree AS up_tree, up.level AS up_level, up.place AS up_place, slot AS up_slot FROM {nodes}
    ) ON tree = n_tree AND level = n_level AND place = n_place
  )
)
SELECT leaf_id, step, digest, siblings FROM climb"""


@dataclass
class Manifest:
    """``leaves``: one row per row of the table; ``nodes``: one row per subtree, with the digests of its levels."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def field_text(value: Column) -> Column:
    """A value as ``length:text`` in UTF-8 bytes, or ``-`` if it is null, so that fields never run into each other."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(values: list[Column]) -> Column:
    return F.unhex(F.sha2(F.concat(*map(field_text, values)), 256))


def _linked(nodes: DataFrame, groups: int) -> DataFrame:
    """Add ``up``, the subtree above a node, and ``slot``, the node's place on its lowest level.

    ``left`` is the number of nodes on the node's level of its tree.  A group's last node goes on into the tree of all groups.
    """
    at = lambda tree, level, place: F.struct(tree.alias("tree"), level.cast("int").alias("level"), F.floor(place / SPAN).alias("place"))
    inside, own, over = F.col("left") > 1, at(F.col("tree"), F.col("level") + 1, F.col("place")), at(F.lit(TOP).cast("bigint"), F.lit(1), F.col("tree"))
    to_top = (F.col("tree") != TOP) & F.lit(groups > 1)
    return nodes.withColumns({"up": F.when(inside, own).when(to_top, over),
                              "slot": (F.when(inside, F.col("place")).otherwise(F.col("tree")) % SPAN).cast("int")})


def _above(digests: Column) -> Column:
    """Hex digests of the next level: one for every ``ARITY`` of ``digests``."""
    width = 64 * ARITY
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.length(digests) - 1) / width)), lambda i: F.substring(digests, (i * width + 1).cast("int"), F.lit(width)))
    return F.array_join(F.transform(runs, lambda run: F.sha2(run, 256)), "")


def _grow(level: DataFrame, widest: int, groups: int, cuts: TableCuts) -> list[DataFrame]:
    """All subtrees above ``level`` (``tree, level, place, left, digest``), one table for each layer of them."""
    layers = []
    while widest > 1:
        members = (level.where("left > 1").groupBy("tree", "level", "left", F.floor(F.col("place") / SPAN).alias("_at"))
                   .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("_members")))
        parents = members.withColumn("_0", F.array_join(F.transform("_members", lambda m: F.lower(F.hex(m["digest"]))), ""))
        for k in range(HEIGHT):  # a tree ends where its level has a single node; elsewhere even a single node has a parent
            parents = parents.withColumn(f"_{k + 1}", F.when(F.col("left") > ARITY**k, _above(F.col(f"_{k}"))))
        steps = F.filter(F.array(*[F.when(F.col(f"_{k + 1}").isNotNull(), F.unhex(f"_{k}")) for k in range(HEIGHT)]), lambda c: c.isNotNull())
        parents = parents.select("tree", (F.col("level") + 1).alias("level"), F.col("_at").alias("place"), F.ceil(F.col("left") / SPAN).alias("left"),
                                 steps.alias("levels"), F.unhex(F.coalesce(*[f"_{k}" for k in range(HEIGHT, 0, -1)])).alias("digest"))
        level = cuts.cut(_linked(parents, groups))
        layers.append(level)
        widest = -(-widest // SPAN)
    return layers


def build_manifest(docs: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id",
                   received: dict[str, Column] | None = None) -> Manifest:
    """Digest every row, and all rows of each ``group`` in ascending ``order``, up to one root.

    ``received`` replaces columns in a second digest of the same row, which is what ``verify_rows`` tests.  Groups are
    ordered by their value, null first.  Rows that share an ``order`` value are ordered by their digests, so the root does not
    depend on how the table is stored; equal rows are leaves of their own.  An empty table has no root.
    """
    cuts, passing = TableCuts(docs.sparkSession, "manifest"), TableCuts(docs.sparkSession, "manifest-leaves")
    now = {**{c: F.col(c) for c in columns}, **(received or {})}
    leaves = docs.select(F.col(group).alias("group"), F.col(order).alias("order"), row_digest([F.col(c) for c in columns]).alias("digest"),
                         row_digest([now[c] for c in columns]).alias("received"))
    leaves = dense_numbering(passing.cut(leaves), ["group", "order", "digest"], "leaf_id", passing, start=0)
    sizes = passing.cut(leaves.groupBy("group").agg(F.count(F.lit(1)).alias("left"), F.min("leaf_id").alias("first")))
    trees = passing.cut(dense_numbering(sizes, ["first"], "tree", passing, start=0))
    groups, widest = trees.agg(F.count(F.lit(1)), F.max("left")).first()
    placed = (leaves.join(trees.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
              .withColumns({"place": F.col("leaf_id") - F.col("first"), "level": F.lit(0)}))
    placed = cuts.cut(_linked(placed, groups).drop("group", "_group", "first"))
    passing.clear()
    layers = _grow(placed, widest or 0, groups, cuts)
    tops = [layer.where((F.col("left") == 1) & (F.col("tree") != TOP)).select("tree", "digest") for layer in [placed, *layers]]
    subroots = cuts.cut(reduce(DataFrame.union, tops))
    over = subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                           F.lit(groups).cast("bigint").alias("left"), "digest")
    layers += _grow(over, groups, groups, cuts)
    top = (layers[-1] if groups > 1 else subroots).select(F.lower(F.hex("digest"))).first() if groups else None
    nodes = reduce(DataFrame.unionByName, layers) if layers else placed.where("false").withColumn("levels", F.array("digest"))
    return Manifest(placed.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree"), nodes, top[0] if top else None)


@contextmanager
def _any_number_of_rows(spark: SparkSession):
    """Lift the limit on rows of a recursive query, which is meant for runaway ones; a climb ends at the root."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def verify_rows(manifest: Manifest) -> DataFrame:
    """Climb from every row as received to a root, with the siblings that the manifest holds.

    Returns ``order, leaf, subroot, root, proof_sha256, folded_root, verified``, digests as lowercase hex; the proof is the
    siblings' digests from the leaf upwards, left to right.
    """
    spark = manifest.leaves.sparkSession
    steps = spark.sql(CLIMB, leaves=manifest.leaves, nodes=manifest.nodes)
    proofs = steps.groupBy("leaf_id").agg(F.array_sort(F.collect_list(F.struct("step", "siblings"))).alias("_path"),
                                          F.max_by("digest", "step").alias("_folded"))
    proof = F.array_join(F.transform("_path", lambda s: F.lower(F.hex(s["siblings"]))), "")
    text = lambda c: F.lower(F.hex(c))
    with _any_number_of_rows(spark):
        proofs = TableCuts(spark, "climb").cut(proofs.select("leaf_id", F.sha2(proof, 256).alias("proof_sha256"), "_folded"))
    return (manifest.leaves.join(proofs, "leaf_id")
            .select("order", text("digest").alias("leaf"), text("subroot").alias("subroot"), F.lit(manifest.root).alias("root"),
                    "proof_sha256", text("_folded").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
