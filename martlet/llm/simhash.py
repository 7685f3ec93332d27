"""Near-duplicate texts by SimHash fingerprints, found through a vantage-point tree.

Each node of the tree holds a vantage fingerprint and a radius: nearer ones go
to its inner side, the others to its outer side.  The leaves are shards that
Spark searches in parallel.  Two fingerprints within ``bits`` of each other lie
at distances from any vantage point that differ by ``bits`` at most (triangle
inequality), so a fingerprint has to visit another shard only where it lies that
close to a boundary; all other branches are pruned without losing a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.store import id_and_text, read_columns, slices, write_and_reread

SHINGLE_WORDS = 4
MOST_BITS = 4
#: Fingerprints in a shard, about: smaller shards make the tree deeper and more of them visit several shards.
SHARD_POINTS = 1 << 17
#: Fingerprints from which the tree is fitted.  They shape the shards, not the result.
FIT_POINTS = 1 << 15
#: Pairs compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 if it has no word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    size = min(shingle, len(words))
    hashed = [xxhash.xxh64_intdigest(joined[a:b], 42)
              for a, b in zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashed, "<u8").view(np.uint8)).reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)).view("<i8")[0])


def fit_tree(points: np.ndarray, leaves: int) -> list:
    """Nested nodes [vantage, radius, inner, outer] over unsigned fingerprints; a leaf is its number."""
    numbers = iter(range(2 * leaves))

    def node(own: np.ndarray, share: int):
        if share <= 1 or len(own) < 2:
            return next(numbers)
        # the vantage point that spreads the others most, out of a few
        spread = [np.bitwise_count(own ^ v) for v in own[::max(1, len(own) // 8)]]
        best = int(np.argmax([d.std() for d in spread]))
        distance = spread[best]
        radius = int(np.median(distance))
        near = distance <= radius
        if near.all():
            return next(numbers)
        return [own[::max(1, len(own) // 8)][best], radius, node(own[near], share // 2), node(own[~near], share // 2)]

    return node(points, leaves)


def shards_of(tree, points: np.ndarray, bits: int) -> list[tuple[int, np.ndarray, bool]]:
    """(shard, places in ``points``, whether at home there) for all shards that the points must be in.

    A pair across a boundary is found on its outer side, so only points at
    home on the inner side start to visit.
    """
    found = []

    def go(node, at: np.ndarray, home: bool) -> None:
        if not len(at):
            return
        if isinstance(node, int):
            found.append((node, at, home))
            return
        vantage, radius, inner, outer = node
        distance = np.bitwise_count(points[at] ^ vantage).astype(int)
        if home:
            go(inner, at[distance <= radius], True)
            go(outer, at[distance > radius], True)
            go(outer, at[(distance <= radius) & (distance + bits > radius)], False)
        else:
            go(inner, at[distance - bits <= radius], False)
            go(outer, at[distance + bits > radius], False)

    go(tree, np.arange(len(points)), True)
    return found


def close_pairs(home: np.ndarray, others: np.ndarray, bits: int):
    """Places (in ``home``, in ``others``) of all pairs within ``bits``, in bounded portions.

    Fingerprints that differ in k bits agree in one of k + 1 bit ranges, so only those are compared.
    """
    edges = np.linspace(0, 64, bits + 2).astype(int)
    for low, high in zip(edges, edges[1:]):
        part = lambda x: x >> np.uint64(low) & np.uint64((1 << int(high - low)) - 1)
        order = np.argsort(part(home), kind="stable")
        keys = part(home)[order]
        first, last = (np.searchsorted(keys, part(others), side) for side in ("left", "right"))
        done, total = 0, np.cumsum(last - first)
        while done < len(others):
            stop = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + PAIRS_AT_ONCE)))
            n = (last - first)[done:stop]
            b = np.repeat(np.arange(done, stop), n)
            a = order[np.arange(n.sum()) + np.repeat(first[done:stop] - np.cumsum(n) + n, n)]
            close = np.bitwise_count(home[a] ^ others[b]) <= bits
            if close.any():
                yield a[close], b[close]
            done = stop


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked places one label, the smallest place of their group."""
    while True:
        while (labels != (labels := labels[labels])).any():
            pass
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)


def near_duplicates(df: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MOST_BITS, id_col: str = "doc_id",
                    text_col: str = "text", shard_points: int = SHARD_POINTS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: groups linked by ``bits`` differing bits or fewer.

    ``component_id`` is the smallest document id that a chain of links reaches.
    Null and blank texts have fingerprint 0 and link like any other.
    """
    def hashed(batches):
        for batch in slices(batches):
            prints = [fingerprint(text or "", shingle) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "print"])

    docs = write_and_reread(id_and_text(df, id_col, text_col).mapInArrow(hashed, "doc_id long, print long"), "simhash")
    points = write_and_reread(docs.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    sample = points.select("print").orderBy(F.xxhash64("print")).limit(FIT_POINTS).toPandas()["print"].to_numpy()
    shards = 1 << max(0, int(np.ceil(np.log2(max(points.count(), 1) / shard_points))))
    tree = fit_tree(sample.astype("<i8").view(np.uint64), shards)

    def dealt(batches):
        for batch in batches:
            own = batch.column("print").to_numpy().view(np.uint64)
            for shard, at, home in shards_of(tree, own, bits):
                yield pa.record_batch([pa.array(np.full(len(at), shard, np.int32)), pa.array(own[at].view(np.int64)),
                                       pa.array(np.full(len(at), home))], names=["shard", "print", "home"])

    def linked(table: pa.Table) -> pa.Table:
        table = table.sort_by([("home", "descending"), ("print", "ascending")])
        own = table["print"].to_numpy().view(np.uint64)
        labels, home = np.arange(len(own)), own[:int(np.sum(table["home"].to_numpy()))]
        for a, b in close_pairs(home, own, bits):
            labels = join_labels(labels, a, b)
        moved = labels != np.arange(len(own))
        return pa.table({"a": own[moved].view(np.int64), "b": own[labels[moved]].view(np.int64)})

    links = points.select("print").mapInArrow(dealt, "shard int, print long, home boolean")
    groups = connected_components(links.groupBy("shard").applyInArrow(linked, "a long, b long"))
    placed = points.join(groups, points["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = write_and_reread(placed.join(smallest, "component").select("print", "component_id"), "components")
    return docs.join(known, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    return near_duplicates(read_columns(spark, root, "documents", ["doc_id", "text"]))
