"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Every row is a leaf, the hash of its columns. Leaves of a group lie in key order, and
every sixteen neighbours are hashed to their parent until one node is left, the group's
subroot. The subroots, in the order of the groups, lead to the root in the same way.

The tree is computed with SQL functions alone. An aligned block of 256 nodes keeps each
level as one string of hex digests, all of one width: a substring of sixteen digests is
hashed to a parent, and what flanks a node's own digest in that substring are its
siblings. The block's last node takes part in the next round, where 256 blocks make one,
so a few rounds cover any number of rows, and no task holds more than a block at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canicule.llm.storage import stored

#: Children of a node, characters of a digest, and nodes of a block.
ARITY = 16
WIDTH = 64
BLOCK = ARITY * ARITY
#: Rows that are numbered in one task, on average.
PART_ROWS = 200_000
FLANKS = "array<struct<left: binary, right: binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: list[Column]) -> Column:
    """Hash of a row: each value with its length in bytes before it, so that no two rows read the same; null is ``-``."""
    values = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos`` (from 0, in the given order) and ``total`` within each ``tree``, for trees of any size.

    ``nodes`` must be a stored table. Rows are range-partitioned, so a large tree is spread over many tasks.
    """
    parts = max(1, -(-nodes.count() // PART_ROWS))
    # written down, as a second evaluation could draw other bounds
    ranged = stored(nodes.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()), "merkle-order")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("tree", "part").agg(F.count("*").alias("size"))
    offsets = sizes.select("tree", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), F.sum("size").over(tree).alias("total"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return ranged.withColumn("place", place).join(offsets, ["tree", "part"]).withColumn("pos", F.col("offset") + F.col("place") - 1).drop("part", "offset", "place")


def parents(level: str) -> Column:
    """The next level of a block: the digest of every sixteen neighbours, as one string."""
    step = ARITY * WIDTH
    return F.expr(f"cast(array_join(transform(sequence(0, cast((length({level}) - 1) div {step} as int)), i -> sha2(substring({level}, i * {step} + 1, {step}), 256)), '') as binary)")


def flanks(level: str, at: str) -> str:
    """SQL for the siblings before and after node ``at`` of a level."""
    return f"""named_struct(
        'left', substring({level}, cast({at} div {ARITY} * {ARITY * WIDTH} + 1 as int), cast({at} % {ARITY} * {WIDTH} as int)),
        'right', substring({level}, cast(({at} + 1) * {WIDTH} + 1 as int), cast(({ARITY - 1} - {at} % {ARITY}) * {WIDTH} as int)))"""


def own_path() -> Column:
    """Siblings of a block's ``member``, level by level, then those of the block itself."""
    low, high = flanks("level0", "member.at"), flanks("level1", f"(member.at div {ARITY})")
    return F.expr(f"concat(case when total = 1 then cast(array() as {FLANKS}) when total <= {ARITY} then array({low}) else array({low}, {high}) end, path)")


def blocks(nodes: DataFrame, most: int, *carried: str) -> DataFrame:
    """Blocks of neighbouring nodes with their ``members``, both levels, their ``path`` to the tree's top, and the ``top``.

    ``nodes`` has ``tree``, ``total``, ``pos`` and ``digest`` (binary) besides the carried columns;
    ``most`` is the largest total.
    """
    member = F.struct((F.col("pos") % BLOCK).cast("int").alias("at"), "digest", *carried)
    grouped = nodes.groupBy("tree", "total", F.floor(F.col("pos") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(member)).alias("members"))
    level0 = F.expr("cast(array_join(transform(members, m -> cast(m.digest as string)), '') as binary)")
    made = grouped.withColumn("level0", level0).withColumn("level1", parents("level0"))
    last = F.when(F.col("total") == 1, F.col("level0")).when(F.col("total") <= ARITY, F.col("level1")).otherwise(F.sha2("level1", 256).cast("binary"))
    made = stored(made.withColumn("node", last), "merkle-blocks")
    if most <= BLOCK:
        return made.withColumn("path", F.expr(f"cast(array() as {FLANKS})")).withColumn("top", F.col("node"))
    above = made.select("tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("pos"), F.col("node").alias("digest"))
    return made.join(paths(above, -(-most // BLOCK)).withColumnRenamed("pos", "block"), ["tree", "block"])


def paths(nodes: DataFrame, most: int, *carried: str) -> DataFrame:
    """``tree``, ``pos``, ``path`` (siblings up to the top) and ``top`` of every node, with the carried columns."""
    each = blocks(nodes, most, *carried).withColumn("member", F.explode("members"))
    return each.select(
        "tree", (F.col("block") * BLOCK + F.col("member.at")).alias("pos"), own_path().alias("path"), "top", *[f"member.{c}" for c in carried]
    )


def manifest(docs: DataFrame, fields: list[str], key: str = "doc_id", group: str = "source", found: dict[str, str] | None = None) -> DataFrame:
    """Leaf, subroot, root and proof of every row, and whether the row as found still leads to the root.

    ``fields`` are the columns that a leaf covers, in this order. ``found`` names for some
    of them the column that holds the value met later, which is to be checked. Returns
    the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (hash of all siblings from
    the leaf to the root), ``folded_root`` (computed from the row as found and its
    siblings) and ``verified``. Rows without a group form one that comes first; rows of
    equal keys lie in the order of their leaves, and rows without a key come first.
    Other columns are ignored. An empty table gives an empty result.
    """
    found = found or {}
    leaf = leaf_digest([F.col(f) for f in fields])
    later = leaf_digest([F.col(found.get(f, f)) for f in fields]) if found else leaf
    # a null group sorts before all texts, an empty one included
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf.cast("binary").alias("digest"), F.nullif(later, leaf).cast("binary").alias("later")), "merkle-leaves")
    ordered = numbered(leaves, ["key", "digest"])
    most = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    grouped = blocks(ordered, most, "key", "later")
    subroots = stored(grouped.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest")), "merkle-subroots")
    upper = paths(numbered(subroots, ["group"]), subroots.count(), "group")
    upper = upper.select(F.col("group").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root"))
    each = grouped.join(upper, "tree").withColumn("path", F.concat("path", "rest")).withColumn("member", F.explode("members"))
    siblings = F.aggregate("path", F.lit(b""), lambda done, s: F.concat(done, s.left, s.right))
    fold = F.aggregate("path", F.coalesce("later", "digest"), lambda node, s: digest(s.left, node, s.right).cast("binary"))
    text = lambda c: F.col(c).cast("string")
    return (
        each.select("member.key", "member.digest", "member.later", own_path().alias("path"), "top", "root")
        .select(F.col("key").alias(key), text("digest").alias("leaf"), text("top").alias("subroot"), text("root").alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), fold.cast("string").alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
