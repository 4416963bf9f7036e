"""Beginnings that conversations share, as a tree: what a cache of prefixes would hold and save.

Every turn gets an id of fixed width, so a conversation becomes a string of
bytes.  Sorted by these strings, conversations are cut into parts of neighbours,
and each part is put into an adaptive radix tree: stretches without a fork take
one node, whose list of children grows with their number.  Forks may lie inside
an id; only depths at the end of a turn give nodes of the result.  Nodes that
reach over a cut are few, and their parts are added up afterwards.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replicant.plans.scratch import scratch_dir

# A turn's id: its number of words, then a digest of role and text.
WORDS, WIDTH = 4, 16
WORD = r"[^\x20\x09-\x0D]+"
# Conversations whose ids are written as one piece of text, and turns in a part of the tree.
IDS, FEW_TURNS, MANY_TURNS = 1 << 16, 10_000, 2_000_000
NODES = "depth long, node binary, conv_id long, parent binary, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"


class Listed:
    """Up to 16 children, by their sorted first bytes."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> Listed | Indexed:
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            return Indexed(self).put(byte, node)
        else:
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        return self

    def ordered(self) -> list[Node]:
        return self.nodes


class Indexed:
    """Up to 48 children, by a table from first bytes to their places."""

    def __init__(self, smaller: Listed):
        self.places, self.nodes = bytearray(256), list(smaller.nodes)
        for place, byte in enumerate(smaller.bytes, 1):
            self.places[byte] = place

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        elif len(self.nodes) == 48:
            return Direct(self).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def ordered(self) -> list[Node]:
        return [self.nodes[place - 1] for place in self.places if place]


class Direct:
    """Any number of children, one place for each first byte."""

    def __init__(self, smaller: Indexed):
        self.nodes = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def ordered(self) -> list[Node]:
        return [node for node in self.nodes if node is not None]


class Node:
    """A stretch of bytes without a fork: it ends at `upto` of any path through it, and starts where its parent ends."""

    __slots__ = ("path", "upto", "entry", "children")

    def __init__(self, path: bytes, upto: int, entry: int | None = None):
        self.path, self.upto, self.entry, self.children = path, upto, entry, Listed()


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the common start of two strings."""
    length = min(len(a), len(b))
    return length - ((int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])).bit_length() + 7) // 8


def insert(root: Node, path: bytes, entry: int) -> None:
    parent, at = root, 0
    while at < len(path):
        node = parent.children.get(path[at])
        if node is None:
            parent.children = parent.children.put(path[at], Node(path, len(path), entry))
            return
        upto = at + shared_bytes(node.path[at : node.upto], path[at : node.upto])
        if upto < node.upto:  # a fork inside the stretch
            fork = Node(node.path, upto)
            fork.children.put(node.path[upto], node)
            parent.children = parent.children.put(path[at], fork)
            node = fork
        parent, at = node, upto
    parent.entry = entry


def open_nodes(path: bytes, beside: bytes | None) -> list[bytes]:
    """A digest of each start of a path, in turns from none on, that a path in the next part shares."""
    digest, keys = sha256(), []
    if beside is not None:
        keys.append(digest.digest())
        for at in range(0, shared_bytes(path, beside) // WIDTH * WIDTH, WIDTH):
            digest.update(path[at : at + WIDTH])
            keys.append(digest.digest())
    return keys


def tree_nodes(paths: list[bytes], counts: list[int], firsts: list[int], ends: list[str], before: bytes | None, after: bytes | None) -> list[list]:
    """Columns of NODES, row by row, for a part's sorted distinct paths.

    before and after are the neighbouring parts' nearest paths.  What a node
    shared with the part before counts once is left to that part, so sums over
    the parts are right.
    """
    root = Node(b"", 0)
    for entry, path in enumerate(paths):
        insert(root, path, entry)
    head, tail = open_nodes(paths[0], before), open_nodes(paths[-1], after)
    order = [(root, 0, True, True, -1)]
    for index, (node, _, is_first, is_last, _) in enumerate(order):  # grows while it is read; parents come first
        children = node.children.ordered()
        order += [(child, node.upto, is_first and i == 0, is_last and i == len(children) - 1, index) for i, child in enumerate(children)]
    # Per tree node: conversations, the smallest, leaves, saved tokens, and the topmost rows below that wait for their parent.
    sums: list[list] = [[0, None, 0, 0, []] for _ in order]
    rows, fresh = [], []
    for index in range(len(order) - 1, -1, -1):
        node, start, is_first, is_last, parent = order[index]
        count, first, leaves, saved, waiting = sums[index]
        if node.entry is not None:
            count, first = count + counts[node.entry], min(firsts[node.entry], firsts[node.entry] if first is None else first)
        deepest, is_end = node.upto // WIDTH, not node.children.ordered()
        for depth in range(deepest, start // WIDTH if index else -1, -1):
            seen, goes_on = is_first and depth < len(head), is_last and depth < len(tail)
            words = int.from_bytes(node.path[(depth - 1) * WIDTH : (depth - 1) * WIDTH + WORDS]) if depth else 0
            saved += count * words - (0 if seen else words)
            leaves += is_end and depth == deepest and not goes_on
            key = head[depth] if seen else tail[depth] if goes_on else None
            ended = ends[node.entry] if node.entry is not None and depth == deepest else None
            for row in waiting:
                rows[row][3 if key else 4] = key or first
            rows.append([depth, key, first, None, None, count, sum(fresh[row] for row in waiting), leaves, saved, ended])
            fresh.append(not seen)
            waiting = [len(rows) - 1]
        if parent >= 0:
            above = sums[parent]
            above[0] += count
            above[1] = first if above[1] is None else min(first, above[1])
            above[2] += leaves
            above[3] += saved
            above[4] += waiting
        sums[index] = []
    return rows


def turn_ids(turns: DataFrame, role: str, text: str) -> DataFrame:
    """Adds `id`, the hexadecimal form of a turn's id; a null role or text is an empty one."""
    who, said = (F.coalesce(F.col(f"`{name}`"), F.lit("")) for name in (role, text))
    digest = F.sha2(F.concat(F.char_length(who).cast("string"), F.lit(":"), who, said), 256)
    words = F.lpad(F.hex(F.regexp_count(said, F.lit(WORD))), 2 * WORDS, "0")
    return turns.withColumn("id", F.concat(words, F.substring(digest, 1, 2 * (WIDTH - WORDS))))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once: n, the number of its conversations, the smallest one, and a digest of their ids.

    The digest is of all ids in order, joined by commas.  They come as pieces
    of text, so that a path which very many conversations share is hashed in
    little memory.
    """
    piece = F.floor(F.col("conv_id") / IDS).alias("piece")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = paths.groupBy("path", piece).agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, found = None, []
        for batch in batches:
            for own, _, ids, n, first in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own == path:
                    digest.update(b",")
                    found[-1][1] += n
                else:
                    if len(found) == 10_000:
                        yield hashed(found, digest)
                        found = []
                    elif found:
                        found[-1][3] = digest.hexdigest()
                    path, digest = own, sha256()
                    found.append([own, n, first, None])
                digest.update(ids.encode())
        if found:
            yield hashed(found, digest)

    def hashed(found: list[list], digest) -> pa.RecordBatch:
        found[-1][3] = digest.hexdigest()
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), (pa.binary(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                                          names=["path", "n", "first", "ends"])

    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(run, "path binary, n long, first long, ends string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A row per distinct start of a conversation, the empty one included.

    conv_id (the smallest conversation that starts so), depth in turns,
    parent_conv_id, n_convs, n_children, n_leaves (starts below it, or itself,
    that no conversation continues), saved_tokens (words that need no second
    reading, here and below) and ends (a digest of the conversations that end
    here, NULL if none does).  Turns go by their number, null first, then by
    content; repeated rows are repeated turns.  Conversations without an id are
    left out.  ``conversations`` may name further ones, which have no turns.
    An empty table gives no row.  Other columns are not read.
    """
    spark, folder = turns.sparkSession, scratch_dir(turns.sparkSession, "prefix-tree")
    said = turn_ids(turns, role, text).select(F.col(f"`{conv}`").cast("long").alias("conv_id"), F.struct(F.col(f"`{turn}`").alias("turn"), "id").alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col(f"`{conv}`").cast("long").alias("conv_id")), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("said")), lambda said: said["id"]), ""))
    distinct_paths(said.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    size = paths.agg(F.sum(F.octet_length("path") / WIDTH + 1)).first()[0] or 0
    parts = int(max(1, min(size // FEW_TURNS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // MANY_TURNS))))
    paths.repartitionByRange(parts, "path").withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/parts")
    parted = spark.read.parquet(f"{folder}/parts")
    edges = parted.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))  # two paths a part

    def build(own: pa.Table, edges: pa.Table) -> pa.Table:
        own, (edge,) = own.sort_by("path"), edges.to_pylist()
        rows = tree_nodes(*(own.column(name).to_pylist() for name in ("path", "n", "first", "ends")), edge["before"], edge["after"])
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind]) for name, kind in (field.split() for field in NODES.split(", "))])
    in_order = Window.partitionBy(F.lit(0)).orderBy("part")
    edges = edges.select("part", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    parted.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(build, NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    totals = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    over_cuts = nodes.filter("node IS NOT NULL").groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.first("parent", ignorenulls=True).alias("parent"), *totals, F.max("ends").alias("ends"))
    over_cuts.withColumn("parent_conv_id", F.lit(None).cast("long")).write.parquet(f"{folder}/over_cuts")
    over_cuts = spark.read.parquet(f"{folder}/over_cuts")
    parents = over_cuts.select(F.col("node").alias("parent"), F.col("conv_id").alias("first"))
    return nodes.filter("node IS NULL").unionByName(over_cuts).join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "first").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")


def with_end_digests(tree: DataFrame) -> DataFrame:
    """The tree with `ends_sha256` in place of `ends`: the digest of an empty text where no conversation ends."""
    return tree.withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))).drop("ends")
