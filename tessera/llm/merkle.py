"""Hash trees over the rows of a dataset, so that any row can be checked against one root.

A row's leaf is the SHA-256 of its values. The leaves of a group, in key order, are hashed three at a
time, level by level, up to the group's subroot, and the subroots in the same way up to the root.

Leaves are cut into aligned blocks of 3^6. A block keeps every level as one string of digests, so its
parents are hashes of fixed-width substrings, and the siblings of a node are the substrings beside it. The
tops of the blocks are the leaves of the next round, so a group of any size is spread over many tasks
and takes few rounds. Siblings are handed down from the top rounds to the bottom one.

Null values count as such, also null groups (first in order) and null keys; rows with equal keys are put
in order by their leaf. A group of one row has its leaf as subroot. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_folder

LEVELS = 6
SPAN = 3 ** LEVELS

# All levels of a block from its lowest: each digest has 64 characters, and three make a parent. In a tree
# of several blocks every block rises by all levels; the only block of a tree rises until one node is left.
_RISE = f"""aggregate(sequence(1, {LEVELS}), array(encode(array_join(transform(members, m -> m.node), ''), 'utf-8')),
    (levels, i) -> if(total > {SPAN} or length(element_at(levels, -1)) > 64,
        concat(levels, array(encode(array_join(transform(sequence(0, (length(element_at(levels, -1)) - 1) div 192),
            run -> sha2(substring(element_at(levels, -1), cast(run * 192 + 1 as int), 192), 256)), ''), 'utf-8'))),
        levels))"""

# For each member of a block, what lies before and after it, or the node above it, in its run of three.
_SIBLINGS = """inline(transform(members, (m, at) -> struct(m.member, m.node, concat(
    transform(slice(levels, 1, size(levels) - 1), (level, up) -> struct(
        decode(substring(level, cast(at div cast(power(3, up + 1) as int) * 192 + 1 as int),
                         cast(at div cast(power(3, up) as int) % 3 * 64 as int)), 'utf-8') as before,
        decode(substring(level, cast(at div cast(power(3, up) as int) * 64 + 65 as int),
                         cast((2 - at div cast(power(3, up) as int) % 3) * 64 as int)), 'utf-8') as after)),
    above) as siblings)))"""


def row_hash(*values: Column) -> Column:
    """The SHA-256 of a row's values, each written with its length; a null differs from any value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _number(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each node's ``slot`` in its ``tree``, from 0, and the tree's ``total``, without gathering a tree in one task."""
    nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("total"), (
        F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("slot", F.col("row") + F.col("shift"))


def _rise(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Hash (tree, total, slot, node, member) rows up to one node a tree: the blocks of every round."""
    spark, rounds = nodes.sparkSession, []
    while True:
        blocks = nodes.groupBy("tree", "total", F.floor(F.col("slot") / SPAN).alias("block")) \
            .agg(F.array_sort(F.collect_list(F.struct("slot", "node", "member"))).alias("members"))
        blocks.withColumn("levels", F.expr(_RISE)).write.parquet(f"{path}-{len(rounds)}")
        blocks = spark.read.parquet(f"{path}-{len(rounds)}") \
            .withColumn("top", F.decode(F.element_at("levels", -1), "utf-8"))
        rounds.append(blocks)
        if blocks.where(F.col("total") > SPAN).isEmpty():
            return rounds
        nodes = blocks.select("tree", F.ceil(F.col("total") / SPAN).alias("total"), F.col("block").alias("slot"),
                              F.col("top").alias("node"), F.struct("block").alias("member"))


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The members of the lowest round with their siblings up to the root.

    ``above`` has (tree, block, above) for the top round; its other columns are handed down.
    """
    handed = [c for c in above.columns if c not in ("tree", "block", "above")]
    for nth, blocks in enumerate(reversed(rounds)):
        found = blocks.join(above, ["tree", "block"]).select("tree", *handed, F.expr(_SIBLINGS))
        if nth < len(rounds) - 1:
            above = found.select("tree", "member.block", F.col("siblings").alias("above"), *handed)
    return found


def prove_rows(rows: DataFrame, hashed: list[str], group: str, key: str, keep: list[str]) -> DataFrame:
    """(row, leaf, siblings, subroot, root) per row; ``row`` holds the columns ``keep``.

    ``siblings`` lists, from the leaf up, the digests ``before`` and ``after`` the node in its run.
    """
    path = work_folder(rows.sparkSession, "hash-trees")
    leaves = rows.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("key"),
                         row_hash(*map(F.col, hashed)).alias("node"), F.struct(*keep).alias("member"))
    # The texts are hashed once; only digests are put in order.
    leaves.write.parquet(f"{path}/leaves")
    leaves = _number(rows.sparkSession.read.parquet(f"{path}/leaves"), ["key", "node"], f"{path}/ordered")
    groups = _rise(leaves, f"{path}/groups")
    subroots = groups[-1].select(F.struct(F.lit(0).alias("group")).alias("tree"), F.col("tree").alias("member"), F.col("top").alias("node"))
    top = _rise(_number(subroots, ["member"], f"{path}/subroots"), f"{path}/top")
    ends = top[-1].select("tree", "block", F.col("top").alias("root"),
                          F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("above"))
    subroots = _descend(top, ends).select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("siblings").alias("above"),
        F.col("node").alias("subroot"), "root")
    return _descend(groups, subroots).select(F.col("member").alias("row"), F.col("node").alias("leaf"), "siblings", "subroot", "root")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Proofs of all ``documents``, tried on the rows as given or, for about half of them, without their line breaks."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = spark.read.parquet(f"{tables}/documents.parquet").select(*columns)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    seen = documents.withColumn("seen", row_hash(*map(F.col, columns[:-1]), changed))
    proofs = prove_rows(seen, columns, "source", "doc_id", ["doc_id", "seen"])
    beside = F.array_join(F.transform("siblings", lambda run: F.concat(run["before"], run["after"])), "")
    return proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                         fold(F.col("row.seen"), F.col("siblings")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
