"""Texts whose sets of word shingles are similar, joined through partition signatures.

Shingles are dealt to numbered partitions by their hash, and what a set holds in one
partition makes one signature.  Two sets that differ in d shingles differ in d
partitions at most, so all their other signatures are equal.  That leaves room to
choose: under one order of all signatures, the first d + 1 of both sets share one.
The order puts rare signatures first, so a passage that many texts repeat joins
only those texts that consist of little else.

Sizes are cut into bands with their own number of partitions; a set that may have
larger partners in the next band gives signatures for that band too.  Equal sets
count as one, and a group with a common signature is first compared with its most
typical member.  Only members that this leaves in different components are then
compared with each other.  Parity sketches, whose differing bits never outnumber the
differing shingles, rule out most pairs; the sets decide about the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.store import id_and_text, read_columns, slices, write_and_reread

SHINGLE_WORDS = 5
#: Least share of common shingles, in percent.
SIMILARITY = 80
#: The largest set of a size band over its smallest.
BAND = 4
#: Shingles in a partition, on average, for the largest sets of a band.
PER_PARTITION = 2
#: Counters, in rows of 1,024, that all shingles are counted in by their hash.  They shape the order, not the result.
COUNTERS = 1 << 20
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 16
#: Documents up to which a list of ids goes to every task.
BROADCAST_IDS = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the finaliser of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles; a shorter text is one shingle, a blank one none."""
    words = (text or "").encode().lower().split()
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashed
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + len(total)]
    return np.unique(mixed(total))


def set_key(shingles: np.ndarray) -> int:
    """Signed 64-bit key that equal sets share."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def most_different(n: int, similarity: int) -> int:
    """Shingles in which a set of ``n`` and a similar one that is not smaller can differ, at most."""
    return (100 - similarity) * (n + 100 * n // similarity) // (100 + similarity)


def signatures(shingles: np.ndarray, often: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Signatures of a set, given how often each of its shingles occurs; similar sets share one."""
    n = len(shingles)
    differ = most_different(n, similarity)
    if not differ:
        return shingles[:0]  # only equal sets are similar
    band = int(np.log(n) / np.log(BAND) + 1e-9)
    found = []
    for band in (band, band + 1):
        if 100 * n // similarity < BAND ** band:
            break
        salt = np.uint64(band)
        partitions = int(BAND ** (band + 1) / PER_PARTITION)
        part = mixed(shingles + salt) % np.uint64(partitions)
        for own in (part, shingles):
            order = np.argsort(own)
            first = np.flatnonzero(np.append(True, np.diff(own[order]) != 0))
            made = mixed(np.add.reduceat(shingles[order], first) + (own[order][first] << np.uint64(8)) + salt)
            rarest = np.minimum.reduceat(often[order], first)
            found.append(made[np.lexsort((made, rarest))[:differ + 1]])
            if len(first) > differ:
                break
            # so few partitions hold anything that all may differ: one partition for each shingle then
    return np.concatenate(found)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls to it; each shingle that two sets differ in changes one bit."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= similarity * (len(a) + len(b) - common)


def _shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """For each counter the logarithm of its count, in eighths; a passage of many texts stands out at any table size."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            found = np.concatenate([shingle_set(text, size) for text in set(batch["text"].to_pylist())])
            counts += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        rows = [r.astype("<i4").tobytes() for r in counts.reshape(-1, 1024)]
        yield pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], names=["row", "counts"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r.as_buffer(), "<i4").astype(np.int64) for r in table["counts"])
        level = (8 * np.log2(total + 1)).astype(np.uint8)
        return pa.table({"row": table["row"][:1], "levels": pa.array([level.tobytes()], pa.binary())})

    rows = docs.select("text").mapInArrow(counted, "row int, counts binary").groupBy("row").applyInArrow(
        added, "row int, levels binary").collect()
    return np.frombuffer(b"".join(bytes(r.levels) for r in sorted(rows, key=lambda r: r.row)), np.uint8)


def similar_texts(df: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``df``.

    ``component_id`` is the smallest document id that a chain of similar texts
    reaches.  Null and blank texts have no shingles and are linked with nothing;
    every row keeps its own result, repeated rows too.
    """
    docs = id_and_text(df, id_col, text_col)
    levels = _shingle_levels(docs, size)

    def signed(batches):
        seen = set()  # copies of a text need its signatures once in a task
        for batch in slices(batches):
            keys, sizes, typical, made, sketches = [], [], [], [], []
            for text in batch["text"].to_pylist():
                own = shingle_set(text, size)
                often = levels[(own % np.uint64(COUNTERS)).astype(np.int64)] if len(own) else own
                keys.append(set_key(own) if len(own) else None)
                sizes.append(len(own))
                typical.append(int(often.mean()) if len(own) else 0)
                new = len(own) and keys[-1] not in seen
                seen.add(keys[-1])
                made.append(signatures(own, often, similarity).view(np.int64) if new else own[:0].view(np.int64))
                sketches.append(parity_sketch(own) if new else None)
            ends = np.cumsum([0, *map(len, made)], dtype=np.int32)
            yield pa.record_batch([batch["doc_id"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(typical, pa.int16()), pa.ListArray.from_arrays(ends, np.concatenate(made)),
                                   pa.array(sketches, pa.list_(pa.int64()))],
                                  names=["doc_id", "key", "n_shingles", "typical", "signatures", "sketch"])

    rows = write_and_reread(docs.mapInArrow(
        signed, "doc_id long, key long, n_shingles long, typical short, signatures array<long>, sketch array<long>"), "signatures")
    sets = rows.filter("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    best = Window.partitionBy("signature").orderBy(F.desc("typical"), "key").rowsBetween(Window.unboundedPreceding, 0)
    shared = rows.select(F.explode("signatures").alias("signature"), "key", "typical").withColumn(
        "hub", F.first("key").over(best)).filter("key <> hub").select("signature", "key", "hub").distinct()
    shared = write_and_reread(shared, "shared-signatures")

    def sketched(df: DataFrame, key: str, mark: str) -> DataFrame:
        """``df`` with size and sketch of the sets that its column ``key`` names."""
        known = rows.filter("sketch IS NOT NULL").select(
            F.col("key").alias(key), F.col("n_shingles").alias(f"n_{mark}"), F.col("sketch").alias(f"sketch_{mark}"))
        return df.join(known.join(df.select(key).distinct(), key, "left_semi").dropDuplicates([key]), key)

    differ = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS))
    maybe = (100 + similarity) * differ <= (100 - similarity) * (F.col("n_a") + F.col("n_b"))

    def as_sets(batches):
        for batch in slices(batches):
            found = [shingle_set(text, size) for text in batch["text"].to_pylist()]
            yield pa.record_batch([pa.array([set_key(s) for s in found], pa.int64()),
                                   pa.array([s.tobytes() for s in found], pa.binary())], names=["key", "shingles"])

    def compared(batches):
        for batch in batches:
            near = [similar(np.frombuffer(a.as_buffer(), "<u8"), np.frombuffer(b.as_buffer(), "<u8"), similarity)
                    for a, b in zip(batch["shingles_a"], batch["shingles_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def links(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b: keys of sets) that are similar."""
        pairs = write_and_reread(pairs.select("a", "b").distinct(), "candidate-pairs")
        ids = write_and_reread(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(
            sets, "key").select(F.col("first_id").alias("doc_id")), "candidate-ids")
        if ids.count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)
        own = write_and_reread(docs.join(ids, "doc_id", "left_semi").mapInArrow(as_sets, "key long, shingles binary"),
                               "candidate-sets").dropDuplicates(["key"])
        both = pairs.join(own.select(F.col("key").alias("a"), F.col("shingles").alias("shingles_a")), "a").join(
            own.select(F.col("key").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        return write_and_reread(both.mapInArrow(compared, "a long, b long"), "similar-sets")

    star = write_and_reread(shared.select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct(), "hub-pairs")
    found = links(sketched(sketched(star, "a", "a"), "b", "b").filter(maybe))
    placed = shared.join(connected_components(found), F.col("key") == F.col("node"), "left").select(
        "signature", F.col("key").alias("a"), F.coalesce("component", "key").alias("component_a"))
    parted = placed.groupBy("signature").agg(F.min("component_a").alias("low"), F.max("component_a").alias("high")).filter(
        "low < high").select("signature")
    rest = write_and_reread(sketched(placed.join(parted, "signature"), "a", "a"), "parted-groups")
    other = rest.select("signature", *[F.col(f"{c}_a").alias(f"{c}_b") for c in ("component", "n", "sketch")],
                        F.col("a").alias("b"))
    found = found.union(links(rest.join(other, "signature").filter("a < b AND component_a <> component_b").filter(maybe)))

    ids = sets.join(connected_components(found), F.col("key") == F.col("node"), "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component"))
    ids = write_and_reread(ids, "components")
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = ids.join(smallest, "component").select("key", "component_id")
    return rows.select("doc_id", "key", "n_shingles").join(ids, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and group of similar texts of all documents."""
    return similar_texts(read_columns(spark, root, "documents", ["doc_id", "text"]))
