"""A Merkle manifest of a corpus, and the check of single rows against its root.

Each source has a tree over its rows, in which three neighbouring nodes have their
digest as parent, and the roots of the sources have such a tree as well. The root
digest stands for the whole corpus.

Trees are built five levels at a time: a block of 3^5 neighbouring nodes is one
group, whatever the size of its source. Every node is stored as a row that links to
its ancestor five levels up and lists the siblings met on the way. Rows are checked by
a recursive query that follows these links to the root, folding each row's present
digest with the siblings. From the top of their block on, all leaves of it meet the same
siblings, so they climb together and these are held once. It takes one step for five
levels, so a corpus of 10^11 rows needs about five.
"""

from __future__ import annotations

import functools
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from .common import documents, stored

ARITY, LEVELS = 3, 5
BLOCK = ARITY**LEVELS
#: The tree over all sources' roots; those of sources start with "=", that of rows without source has no name.
TOP = "/"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# {blocks} has id, up (the first link) and digests (one for each leaf); {nodes} has id, up, siblings, and subroot for the root of a source.
CLIMB_SQL = """
WITH RECURSIVE climb(block, id, digests, subroot, proof) AS (
  SELECT id, up, digests, CAST(NULL AS STRING), CAST('' AS BINARY) FROM {blocks}
  UNION ALL
  SELECT c.block, n.up,
         transform(c.digests, leaf -> aggregate(n.siblings, leaf,
                   (below, s) -> sha2(concat(lower(hex(s.before)), below, lower(hex(s.after))), 256))),
         coalesce(c.subroot, n.subroot),
         aggregate(n.siblings, c.proof, (passed, s) -> concat(passed, s.before, s.after))
  FROM climb AS c JOIN {nodes} AS n ON c.id = n.id)
SELECT block, digests AS folded, subroot, proof FROM climb WHERE id IS NULL
"""


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over each value's length in bytes, a colon and the value; a null is a dash."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*(part(c.cast("string")) for c in columns)), 256)


def block_tree(digests: list[str], first: bool) -> tuple[str, list]:
    """The node above a block, and for each node of the block its siblings on the way there.

    Only the ``first`` block of a tree can be the only one, and then the tree ends where one node is left.
    """
    places, siblings = list(range(len(digests))), [[] for _ in digests]
    for _ in range(LEVELS):
        if first and len(digests) == 1:
            break
        for i, at in enumerate(places):
            start = at - at % ARITY
            before, after = digests[start:at], digests[at + 1 : start + ARITY]
            siblings[i].append((bytes.fromhex("".join(before)), bytes.fromhex("".join(after))))
            places[i] = at // ARITY
        digests = [hashlib.sha256("".join(digests[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(digests), ARITY)]
    return digests[0], siblings


def with_tree(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the ``top`` of each and the ``siblings`` of its nodes."""
    tree_of = F.udf(block_tree, "top string, siblings array<array<struct<before: binary, after: binary>>>")
    return blocks.withColumn("_tree", tree_of(F.col("nodes.digest"), F.col("block") == 0)).select(*blocks.columns, "_tree.*")


def node_id(tree: Column, step: int, place: Column) -> Column:
    return F.concat_ws(":", F.lit(str(step)), place.cast("string"), tree)


def build_trees(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of neighbouring nodes, for every fifth level of all trees; the last list holds each tree's root as ``top``.

    ``leaves`` has a ``tree``, the leaf's ``place`` in it from 0 and its ``digest``. Further columns stay with the
    leaves in their block. A tree that ends early passes its root on.
    """
    levels, nodes, largest = [], leaves, (leaves.agg(F.max("place")).first()[0] or 0) + 1
    while True:
        of_node = [c for c in nodes.columns if c not in ("tree", "place")]
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", *of_node))).alias("nodes"))
        levels.append(stored(with_tree(blocks).drop("siblings"), "manifest_blocks"))
        if largest <= BLOCK:
            return levels
        nodes, largest = levels[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("digest")), -(-largest // BLOCK)


def links(level: DataFrame, node: Column, up: Column, subroot: Column) -> DataFrame:
    """A row for each ``node`` of a level, with its siblings up to the next."""
    return with_tree(level.drop("top")).select("tree", up.alias("up"), F.explode(F.arrays_zip("nodes", "siblings")).alias("node")).select(
        node.alias("id"), "up", "node.siblings", subroot.cast("string").alias("subroot"))


def climb(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """The root that each leaf's digest leads to, and the siblings on the way, by a recursive query over the linked nodes."""
    spark = blocks.sparkSession
    names = {"blocks": f"blocks_{uuid.uuid4().hex}", "nodes": f"nodes_{uuid.uuid4().hex}"}
    before = spark.conf.get(ROW_LIMIT)
    blocks.createOrReplaceTempView(names["blocks"])
    nodes.createOrReplaceTempView(names["nodes"])
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return stored(spark.sql(CLIMB_SQL.format(**names)), "manifest_climb")
    finally:
        spark.conf.set(ROW_LIMIT, before)
        for name in names.values():
            spark.catalog.dropTempView(name)


def verify_rows(docs: DataFrame, now: dict[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check each row's present values against it.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; other columns are not read. ``now``
    gives columns whose present value differs from the one in the manifest.

    Returns per row ``doc_id, leaf, subroot`` (of its source) ``, root, proof_sha256`` (digest of all siblings from
    leaf to root) ``, folded_root`` and ``verified``. Rows without source are a source of
    their own, before the others. Rows that repeat an id are ordered by their digest, and
    one with a null id comes first. An empty table gives an empty result.
    """
    present = [(now or {}).get(c, F.col(c)) for c in COLUMNS]
    leaves = number_rows(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        row_digest([F.col(c) for c in COLUMNS]).alias("digest"), row_digest(present).alias("present")), ["tree"], ["doc_id", "digest"], "place")
    levels = build_trees(leaves.withColumn("place", F.col("place") - 1))

    # The sources' roots are the leaves of the tree on top.
    sources = number_rows(levels[-1].select("tree", F.col("top").alias("digest")), [], ["tree"], "place")
    upper = build_trees(sources.select(
        F.lit(TOP).alias("tree"), (F.col("place") - 1).alias("place"), "digest", node_id(F.col("tree"), len(levels), F.lit(0)).alias("id")))
    root = upper[-1].first()

    place, none = F.col("node.nodes.place"), F.lit(None)
    above = lambda step: node_id(F.col("tree"), step + 1, F.col("block"))
    nodes = [links(level, node_id(F.col("tree"), step, place), above(step), none) for step, level in enumerate(levels) if step]
    for step, level in enumerate(upper):
        up = above(step) if level is not upper[-1] else none.cast("string")
        own = node_id(F.col("tree"), step, place) if step else F.col("node.nodes.id")
        nodes.append(links(level, own, up, none if step else F.col("node.nodes.digest")))

    # The first links of leaves lie within their block, which has their siblings at hand.
    fold = lambda below, s: F.sha2(F.concat(F.lower(F.hex(s["before"])), below, F.lower(F.hex(s["after"]))), 256)
    blocks = levels[0].withColumn("id", node_id(F.col("tree"), 0, F.col("block")))
    found = climb(with_tree(blocks.drop("top")).select("id", above(0).alias("up"), F.zip_with(
        "nodes", "siblings", lambda leaf, siblings: F.aggregate(siblings, leaf["present"], fold)).alias("digests")),
        stored(functools.reduce(DataFrame.union, nodes), "manifest_nodes"))
    leaf, digest = F.col("leaf.nodes"), F.lit(root["top"] if root else None).cast("string")
    own = F.aggregate("leaf.siblings", F.lit(b""), lambda passed, s: F.concat(passed, s["before"], s["after"]))
    return with_tree(blocks.drop("top").join(found.withColumnRenamed("block", "id"), "id")).select(
        "subroot", "proof", F.explode(F.arrays_zip("nodes", "siblings", "folded")).alias("leaf")).select(
        leaf["doc_id"].alias("doc_id"), leaf["digest"].alias("leaf"), "subroot", digest.alias("root"),
        F.sha2(F.lower(F.hex(F.concat(own, F.col("proof")))), 256).alias("proof_sha256"),
        F.col("leaf.folded").alias("folded_root"), (F.col("leaf.folded") == digest).alias("verified"))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' manifest, checked against copies half of which have lost their line ends."""
    lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verify_rows(documents(spark, data_dir), {"text": lost})
