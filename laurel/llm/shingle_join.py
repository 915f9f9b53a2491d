"""Documents that share most of their word shingles, found with signature trees.

A document is the set of its distinct shingles (runs of ``words`` words; a
shorter text is one shingle as a whole). Two documents link when the Jaccard
similarity of their sets reaches a percentage, and linked documents form
groups.

Equal sets are one candidate from the start, so a text copied a million times
is compared once. Candidates that agree on any of several min-hash keys meet in
a cluster; the number of keys is such that a pair at the threshold is missed
with a probability below one in a billion. In a cluster, a signature tree holds
at every node the OR of its documents' token bitmaps and the range of their set
sizes. Two nodes are compared side by side and left as soon as the largest
overlap possible is too small, or when all their documents are connected
already; the remaining pairs are checked on their full sets.

Clusters are cut into nodes of bounded size that travel as tasks: each is first
compared with itself and the cluster's first node, which connects most of a
large group of near copies. Only documents still outside the largest group of
their cluster are then compared with all others, in blocks. No list of pairs is
ever made.

Defined cases: null or blank text has an empty set and links with nothing; a
null id has no group; rows with the same id belong together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.unions import BLOCK_ROWS, in_blocks, star_links
from laurel.llm.words import word_codes
from laurel.operators.components import connected_components
from laurel.session import stored

ROWS_PER_KEY = 3  # min-hashes that a key combines
MISSED = 1e-9  # chance that a pair at the threshold shares no key
BITMAP = 4096
FANOUT = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted codes of the distinct shingles."""
    codes = word_codes(text)
    if not len(codes):
        return codes
    length = min(words, len(codes))
    mixed = np.full(len(codes) - length + 1, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ codes[i:len(codes) - length + 1 + i]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@dataclass
class Node:
    """Part of a signature tree: a run of documents in order of set size."""

    first: int
    last: int
    bits: int
    smallest: int
    largest: int
    doubled: int  # most shingles of one document that share a bit with another
    children: list[Node]


def _leaf(at: int, shingles: np.ndarray) -> Node:
    bitmap = np.zeros(BITMAP, np.uint8)
    bitmap[(shingles % np.uint64(BITMAP)).astype(np.int64)] = 1
    bits = int.from_bytes(np.packbits(bitmap).tobytes())
    return Node(at, at + 1, bits, len(shingles), len(shingles), len(shingles) - bits.bit_count(), [])


def signature_tree(sets: list[np.ndarray]) -> Node:
    """Tree over sets that stand in order of size."""
    level = [_leaf(i, s) for i, s in enumerate(sets)]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), FANOUT):
            part = level[i:i + FANOUT]
            bits = 0
            for node in part:
                bits |= node.bits
            above.append(Node(part[0].first, part[-1].last, bits, part[0].smallest, part[-1].largest,
                              max(n.doubled for n in part), part))
        level = above
    return level[0]


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions a, b) that connect all sets whose similarity reaches ``percent``."""
    root = np.arange(len(sets))
    members = [frozenset(s.tolist()) for s in sets]
    a, b = [], []

    def compare(x: Node, y: Node) -> None:
        if root[x.first] != root[y.first]:
            both = len(members[x.first] & members[y.first])
            if both * 100 >= percent * (x.smallest + y.smallest - both):
                a.append(x.first)
                b.append(y.first)
                root[root == root[y.first]] = root[x.first]

    def visit(x: Node, y: Node) -> None:
        needed = percent * (x.smallest + y.smallest) / (100 + percent)
        if x.largest * 100 < percent * y.smallest or y.largest * 100 < percent * x.smallest:
            return
        if (x.bits & y.bits).bit_count() + min(x.doubled, y.doubled) < needed:
            return
        if not x.children and not y.children:
            compare(x, y)
            return
        one = root[x.first]
        if (root[x.first:x.last] == one).all() and (root[y.first:y.last] == one).all():
            return
        for i, left in enumerate(x.children or [x]):
            for right in (y.children[i:] if x is y else y.children or [y]):
                visit(left, right)

    if sets:
        tree = signature_tree(sets)
        if tree.children:
            visit(tree, tree)
    return np.array(a, np.int64), np.array(b, np.int64)


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, a 128-bit code of the whole set and the min-hash keys of every document."""
    keys = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS_PER_KEY))
    factors = np.random.default_rng(11).integers(1, 2**63, keys * ROWS_PER_KEY, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, whole, found = [], np.zeros((2, batch.num_rows), np.int64), []
            for i, text in enumerate(batch.column("text")):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if len(shingles):
                    # Products of 64-bit codes; long sets go through in parts.
                    low = np.min([(factors[:, None] * shingles[p:p + 4096]).min(1)
                                  for p in range(0, len(shingles), 4096)], axis=0).reshape(keys, ROWS_PER_KEY)
                    key = np.arange(keys, dtype=np.uint64)
                    for r in range(ROWS_PER_KEY):
                        key = (key ^ low[:, r]) * MIX
                        key ^= key >> np.uint64(31)
                    found.append(key.astype(np.int64))
                    whole[:, i] = np.array([np.bitwise_xor.reduce(shingles * MIX), shingles.sum()], np.uint64).astype(np.int64)
                else:
                    found.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(whole[0]), pa.array(whole[1]),
                 pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "code_a", "code_b", "keys"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(sign, "doc_id long, n_shingles long, code_a long, code_b long, keys array<long>"))


def _compare(words: int, percent: int):
    def links(part: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in part["text"]]
        order = np.argsort([len(s) for s in sets], kind="stable")
        a, b = linked_sets([sets[i] for i in order], percent)
        return star_links(part["doc_id"].to_numpy()[order], a, b)
    return links


def near_duplicate_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    """
    signed = stored(_signatures(docs, words, percent), "shingles")
    sets = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(sets.groupBy("code_a", "code_b", "n_shingles")
                     .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "shingles")
    firsts = classes.select(F.col("first").alias("doc_id")).distinct()
    keyed = sets.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    clusters = stored(connected_components(keyed.join(shared, "key", "left_semi"), "doc_id", "key"), "shingles")

    # Nodes of a cluster: documents dealt by hash, about BLOCK_ROWS / 2 in each.
    nodes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) * 2 / BLOCK_ROWS).alias("nodes"))
    # The clusters grow with the corpus, so this is a shuffle join at every size.
    members = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .join(clusters.hint("merge"), "doc_id")
                     .join(nodes, "component")
                     .withColumn("node", F.pmod(F.xxhash64("doc_id"), "nodes").cast("int")), "shingles")
    first_too = F.when(F.col("node") == 0, F.sequence(F.lit(0), F.col("nodes").cast("int") - 1)).otherwise(F.array("node"))
    compare = _compare(words, percent)
    links = stored(members.select("component", "doc_id", "text", F.explode(first_too).alias("task"))
                   .groupBy("component", "task").applyInPandas(compare, "node long, root long"), "shingles")

    large = members.where("nodes > 1")
    if not large.isEmpty():
        joined = connected_components(links, "node", "root").select(F.col("node").alias("doc_id"),
                                                                    F.col("component").alias("group"))
        grouped = stored(large.select("component", "doc_id").distinct().join(joined, "doc_id", "left")
                         .withColumn("group", F.coalesce("group", "doc_id")), "shingles")
        sizes = grouped.groupBy("component", "group").count()
        largest = sizes.groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("group"))
        outside = grouped.join(largest, ["component", "group"], "left_anti").select("doc_id")
        some, others = in_blocks(large.select("component", "doc_id", "text").join(outside, "doc_id", "left_semi"),
                                 large.select("component", "doc_id", "text"), "component", "doc_id")
        keys = ["component", "_l", "_r"]
        more = (some.groupBy(*keys).cogroup(others.groupBy(*keys))
                .applyInPandas(lambda x, y: compare(pd.concat([x, y]).drop_duplicates(["doc_id", "text"])),
                               "node long, root long"))
        links = links.unionByName(stored(more, "shingles"))

    # Equal sets belong together as well; single documents need no edge.
    copies = (sets.join(classes.where("first < last"), ["code_a", "code_b", "n_shingles"])
              .select(F.col("doc_id").alias("node"), F.col("first").alias("root")))
    grouped = connected_components(links.unionByName(copies), "node", "root")
    return (signed.select("doc_id", "n_shingles").join(grouped, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Drop near duplicates: of each group, one row of the smallest id stays, with all its columns.

    Rows without an id are kept.
    """
    groups = near_duplicate_documents(docs, words, percent).where(F.col("doc_id") != F.col("component_id"))
    rest = docs.join(groups.select(F.col("doc_id").alias("_doc")).distinct(), F.col("doc_id") == F.col("_doc"), "left_anti")
    again = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), "text"))
    return rest.withColumn("_again", F.when(F.col("doc_id").isNull(), 1).otherwise(again)).where("_again = 1").drop("_again")
