"""Packing documents into training sequences with an even mix of sources.

Every source is a queue of tokens.  Each sequence is filled by deficit
round-robin: a queue is owed its share of every sequence, gives its tokens when
it is owed enough, and carries what it is still owed to the next sequence.

To run in parallel, the stream of sequences is cut into blocks.  What each queue
has given before a block follows from the queues' totals alone, so every task
knows the deficits it starts from, and all blocks hold equally many tokens
however uneven the sources are.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.store import read_columns, slices, write_and_reread
from martlet.llm.tokens import encoder, tokenizer_file

SEQUENCES_A_BLOCK = 256
LEAST_PIECE = 128
#: Sources without a target of their own share one queue beyond this many largest ones.
MAX_QUEUES = 1000
#: Rows of the (task, queue) offset table up to which it is broadcast: about 30 MB.
BROADCAST_ROWS = 1_000_000

ENCODED = "part int, queue int, at long, doc_id long, n_tokens long, ids binary"
CUT = "block long, queue int, at long, doc_id long, start long, length long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Shares:
    """How many tokens each queue has given once the first ``k`` tokens are packed.

    Queues give in proportion to ``rates`` until they are empty.  The counts
    never fall as ``k`` grows, and they always add up to ``k``.
    """

    def __init__(self, totals: np.ndarray, rates: np.ndarray):
        self.totals, self.rates = totals.astype(float), rates / rates.sum()
        self.tokens = int(totals.sum())
        self.last = 2 * float(np.max((self.totals + 1) / self.rates))

    def _at(self, time: float) -> np.ndarray:
        return np.minimum(self.totals, np.floor(time * self.rates + 0.5))

    @lru_cache(maxsize=4096)
    def given(self, k: int) -> np.ndarray:
        low, high = 0.0, self.last
        while low < (middle := (low + high) / 2) < high:
            low, high = (middle, high) if self._at(middle).sum() <= k else (low, middle)
        done, step = self._at(low), self._at(high) - self._at(low)
        # queues that give a token at the same moment take turns by their number
        return (done + np.clip(k - done.sum() - np.cumsum(step) + step, 0, step)).astype(np.int64)


def turns(quotas: np.ndarray, room: int, least: int = LEAST_PIECE) -> list[tuple[int, int, int]]:
    """Deficit round-robin over one block: (sequence, queue, tokens) in the order of serving."""
    left, owed, served = quotas.copy(), np.zeros(len(quotas)), []
    sequences = -(-int(quotas.sum()) // room)
    gain = quotas / max(sequences, 1)
    for sequence in range(sequences):
        owed += gain
        free = min(room, int(left.sum()))
        for queue in np.roll(np.flatnonzero((left > 0) & (owed >= np.minimum(least, left))), -sequence):
            if take := min(int(owed[queue]), int(left[queue]), free):
                served.append((sequence, int(queue), take))
                left[queue], owed[queue], free = left[queue] - take, owed[queue] - take, free - take
        while free:  # the queue that is owed most fills up, on account of later sequences
            queue = int(np.argmax(np.where(left > 0, owed, -np.inf)))
            take = min(max(least, int(owed[queue])), int(left[queue]), free)
            served.append((sequence, queue, take))
            left[queue], owed[queue], free = left[queue] - take, owed[queue] - take, free - take
    return served


def _encoded(df: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every document's ids, and their place in its queue among the documents of the same task."""
    def encode(batches):
        enc, part, reached = encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in slices(batches, max_bytes=2 << 20):
            ids, lengths = enc.encode(batch.column("text"), end_id)
            small = np.uint16 if len(enc.byte_lengths) <= 1 << 16 else np.uint32
            ends, at = np.cumsum(lengths), []
            for queue, n in zip(batch.column("queue").to_pylist(), lengths.tolist()):
                at.append(reached.get(queue, 0))
                reached[queue] = at[-1] + n
            data = ids.astype(small)
            pieces = [data[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
            yield pa.record_batch([pa.array(np.full(len(at), part, np.int32)), batch.column("queue"), pa.array(at),
                                   batch.column("doc_id"), pa.array(lengths), pa.array(pieces, pa.binary())],
                                  names=["part", "queue", "at", "doc_id", "n_tokens", "ids"])

    return write_and_reread(df.mapInArrow(encode, ENCODED), "encoded")


def pack(df: DataFrame, tokenizer: str, end_id: int, length: int = 4096, targets: dict[str, float] | None = None,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Cut all documents into pieces and lay them gapless into sequences of ``length`` tokens.

    ``targets`` maps sources to their wanted shares of every sequence; by default
    each source keeps its share of the corpus, so that all queues end together.
    When a queue runs dry, the others go on in proportion.  Only the last sequence
    can be shorter.  Returns the pieces, with their ids as 32-bit little-endian.

    A null text is an empty document, which still has its end id; a null source is
    a source of its own.  Repeated rows are packed as often as they occur.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                     F.col(source_col).cast("string").alias("source"))
    named = F.coalesce(F.col("source").isin(list(targets or ())), F.lit(False))
    largest = (rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(named.desc(), F.desc("n"), "source").limit(MAX_QUEUES + len(targets or ())).collect())
    names = spark.createDataFrame([(r.source, i) for i, r in enumerate(largest)], "name string, queue int")
    rows = rows.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "text", F.coalesce("queue", F.lit(len(largest))).alias("queue"))
    encoded = _encoded(rows, tokenizer, end_id)

    by_part = encoded.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = write_and_reread(by_part.select(
        "queue", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "queue-offsets")
    totals = np.zeros(len(largest) + 1, np.int64)
    for r in offsets.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        totals[r.queue] = r.n
    if not totals.any():
        return spark.createDataFrame([], PIECES)
    rates = np.maximum(totals, 1e-9).astype(float)
    if targets:
        rates = np.array([max(targets.get(r.source, 0.0), 1e-9) for r in largest] + [1e-9])
    shares, block_tokens = Shares(totals, rates), SEQUENCES_A_BLOCK * length
    if offsets.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    placed = encoded.join(offsets.drop("n"), ["queue", "part"]).select(
        "queue", (F.col("at") + F.col("before")).alias("at"), "doc_id", "n_tokens", "ids")

    def cut(batches):
        given = lambda block: shares.given(min(block * block_tokens, shares.tokens))
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                queue, at, start, size = r["queue"], r["at"], 0, len(r["ids"]) // r["n_tokens"]
                block = bisect_right(range(shares.tokens // block_tokens + 1), at, key=lambda b: given(b)[queue]) - 1
                while start < r["n_tokens"]:
                    first, end = int(given(block)[queue]), int(given(block + 1)[queue])
                    n = min(r["n_tokens"] - start, end - at)
                    if n > 0:
                        out.append((block, queue, at - first, r["doc_id"], start, n, r["n_tokens"],
                                    r["ids"][start * size:(start + n) * size]))
                    at, start, block = at + n, start + n, block + 1
            if out:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), (
                    pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.binary()))],
                    names=["block", "queue", "at", "doc_id", "start", "length", "doc_tokens", "ids"])

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("queue", "ascending"), ("at", "ascending")])
        block, rows = table["block"][0].as_py(), table.drop_columns(["block"]).to_pylist()
        queues: dict[int, list] = {}
        for r in rows:
            ids = np.frombuffer(r["ids"], f"<u{len(r['ids']) // r['length']}").astype("<u4")
            queues.setdefault(r["queue"], []).append((r["doc_id"], r["start"], r["doc_tokens"], ids))
        quotas = np.zeros(max(queues) + 1, np.int64)
        for queue, docs in queues.items():
            quotas[queue] = sum(len(d[3]) for d in docs)
            docs.reverse()
        out, now, offset = [], 0, 0
        for sequence, queue, tokens in turns(quotas, length):
            now, offset = sequence, offset if sequence == now else 0
            while tokens:
                doc_id, start, doc_tokens, ids = queues[queue].pop()
                n = min(tokens, len(ids))
                out.append((doc_id, start, n, doc_tokens, block * SEQUENCES_A_BLOCK + sequence, offset,
                            ids[:n].tobytes()))
                if n < len(ids):
                    queues[queue].append((doc_id, start + n, doc_tokens, ids[n:]))
                tokens, offset = tokens - n, offset + n
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out), (*[pa.int64()] * 6, pa.binary()))],
                        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    pieces = placed.mapInArrow(cut, CUT)
    return pieces.groupBy("block").applyInArrow(fill, PIECES)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, every source at its share of the corpus."""
    return packed_pieces(read_columns(spark, root, "documents", ["doc_id", "text", "source"]))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
