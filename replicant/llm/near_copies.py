"""Near-copies of documents by fingerprints of their word shingles.

A fingerprint keeps, for each of 64 bits, what most shingle hashes say, so
texts that share most shingles differ in few bits.  Fingerprints that differ
in at most `distance` bits agree in full on some `distance` of `2 * distance`
blocks of bits.  They meet in the bucket of those blocks, where the bits are
compared.  The values of a large bucket are dealt again by further blocks of
their other bits; 16 bits are then left to differ, so no bucket grows beyond
65,536 fingerprints, whatever share of the documents are near-copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.llm.blocks import map_texts, one_batch
from replicant.llm.components import components, with_least
from replicant.plans.scratch import scratch_dir

SEED = 42
COUNTED = 1 << 16  # hashes whose bits are counted at a time
SPLIT_ABOVE = 256  # fingerprints in a bucket that are compared without finer blocks
DEAL_ABOVE = 4096  # fingerprints in a bucket that one task splits by itself
DEALT = -1  # in place of a mask's number in buckets that need no further split


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority of each bit over the hashes of a text's lower-cased word shingles; 0 without words."""
    words = text.lower().split()
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    count = len(words) - shingle + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=count)
    bits = sum(np.unpackbits(hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for at in range(0, count, COUNTED))
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """key, the kept columns and `bits`, the fingerprint of each text as a long; a null text is like an empty one."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [fingerprint(value or b"", shingle) for value in texts.cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(found, dtype=np.uint64).view(np.int64))]

    return map_texts(docs, "bits long", compute, [key, *keep], text)


def block_masks(distance: int, within: int = (1 << 64) - 1) -> list[int]:
    """Bits that some pair of values may share in full if they differ in at most `distance` of the bits within."""
    places = [i for i in range(64) if within >> i & 1]
    blocks = [sum(1 << i for i in part.tolist()) for part in np.array_split(places, 2 * distance)]
    return [sum(shared) for shared in combinations(blocks, distance)]


def linked(values: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all values within a distance of each other: a position, and the positions it is joined to.

    Each value found is taken out of later comparisons, so a dense group of
    near-copies costs little and gives one link a value, not all pairs.
    """
    left = np.arange(len(values))
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        reached = [root]
        while reached and len(left):
            close = np.bitwise_count(values[left] ^ values[reached.pop()]) <= distance
            if close.any():
                yield root, left[close]
                reached += left[close].tolist()
                left = left[~close]


@cache
def finer_masks(block: int, distance: int) -> list[int]:
    """The bits that a bucket shares, each time with some further blocks of its other bits."""
    shared = block_masks(distance)[block]
    return [shared | more for more in block_masks(distance, ~shared & (1 << 64) - 1)]


def bucket_links(keys: np.ndarray, values: np.ndarray, blocks: np.ndarray | None, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions that connect close values with equal keys; keys are sorted.

    blocks tells which mask made each key, or DEALT; large buckets of a mask are split by finer masks.
    """
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
    yield pairs, pairs + 1
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        own = values[start : start + size]
        if size > SPLIT_ABOVE and blocks is not None and blocks[start] != DEALT:
            for mask in finer_masks(int(blocks[start]), distance):
                order = np.argsort(own & np.uint64(mask), kind="stable")
                for a, b in bucket_links((own & np.uint64(mask))[order], own[order], None, distance):
                    yield start + order[a], start + order[b]
        else:
            for root, others in linked(own, distance):
                yield np.full(len(others), start + root), start + others


def bit_mask(mask: int) -> Column:
    """A mask of 64 bits as a long."""
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def buckets_of(distinct: DataFrame, distance: int, folder: str) -> DataFrame:
    """bucket, block and bits: each fingerprint once for every bucket in which it may meet close ones.

    Buckets are counted first, which shuffles one number per bucket and map
    task, so that large ones are split before their rows are brought together.
    """
    masks = block_masks(distance)
    shared = F.posexplode(F.array(*[F.col("bits").bitwiseAND(bit_mask(mask)) for mask in masks])).alias("block", "shared")
    keyed = distinct.select("bits", shared).withColumn("bucket", F.xxhash64("block", "shared")).drop("shared")
    keyed.groupBy("bucket").count().filter(F.col("count") > DEAL_ABOVE).select("bucket").write.parquet(folder)
    large = distinct.sparkSession.read.schema("bucket long").parquet(folder).withColumn("large", F.lit(True))
    finer = F.get(F.array(*[F.array(*map(bit_mask, finer_masks(block, distance))) for block in range(len(masks))]), "block")
    dealt = F.transform(finer, lambda mask: F.xxhash64("block", mask, F.col("bits").bitwiseAND(mask)))
    return keyed.join(large, "bucket", "left").select(
        F.explode(F.when(F.col("large"), dealt).otherwise(F.array("bucket"))).alias("bucket"),
        F.when(F.col("large"), DEALT).otherwise(F.col("block")).alias("block"), "bits",
    )


def close_links(distinct: DataFrame, distance: int, folder: str) -> DataFrame:
    """Links (a, b) that connect all fingerprints which differ in at most `distance` bits.

    distinct has a column bits, no fingerprint twice.  The names of large
    buckets are kept in the given new folder.
    """
    buckets = buckets_of(distinct, distance, folder).repartition("bucket").sortWithinPartitions("bucket")

    def links(rows: pa.RecordBatch) -> pa.RecordBatch:
        bucket, block, bits = (column.to_numpy() for column in rows.columns)
        found = list(bucket_links(bucket, bits.view(np.uint64), block, distance))
        a, b = (np.concatenate([pair[i] for pair in found]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(bits[a]), pa.array(bits[b])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch.column(0).to_numpy()
            # Rows of the last bucket wait for the rest of it.
            last = int(np.searchsorted(bucket, bucket[-1]))
            if held and (last or held[-1].column(0)[-1].as_py() != bucket[0]):
                head = int(np.searchsorted(bucket, held[-1].column(0)[-1].as_py(), side="right"))
                yield links(one_batch([*held, batch.slice(0, head)]) if head else one_batch(held))
                held = []
                if last > head:
                    yield links(batch.slice(head, last - head))
            elif last:
                yield links(batch.slice(0, last))
            held.append(batch.slice(last))
        if held:
            yield links(one_batch(held))

    return buckets.mapInArrow(run, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """key, the kept columns, bits and component of every document: the smallest integer key reachable over fingerprints within the distance.

    Texts without words share fingerprint 0 and are linked like any others.
    Rows with a null key have the component of their fingerprint, if it has
    one.  Repeated rows stay repeated; other columns are not read.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "near-copies")
    fingerprints(docs, shingle, key, text, keep).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    found.groupBy("bits").agg(F.min(key).cast("long").alias("doc")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    # Fingerprints are linked, not keys, as one key may stand on texts of several groups.
    linked_bits = components(close_links(distinct.filter("doc IS NOT NULL"), distance, f"{folder}/large"), f"{folder}/links")
    grouped = distinct.join(linked_bits, F.col("bits") == F.col("node"), "left").select(F.coalesce("component", "bits").alias("a"), F.col("bits").alias("b"), "doc")
    grouped.write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    least = grouped.groupBy("a").agg(F.min("doc").alias("least"), F.count("*").alias("links"))
    with_least(grouped, least, grouped.count()).select(F.col("b").alias("bits"), F.col("least").alias("component")).write.parquet(f"{folder}/groups")
    return found.join(spark.read.parquet(f"{folder}/groups"), "bits").select(key, *keep, "bits", "component")


def documents_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id among its near-copies."""
    groups = near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
