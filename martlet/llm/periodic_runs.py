"""Passages that repeat themselves: maximal runs of words with a period.

A run of length 3q or more with period q holds a block that starts at a multiple of
its step, is q words long or a little more, and occurs again q words later.  No copy
lies nearer, or q would not be the smallest period.  So it is enough to ask, for blocks
of the lengths 2**k and 3 * 2**(k-1), for the next occurrence in the neighbouring window:
the first two occurrences there start an arithmetic progression whose difference is the
candidate period.  The question is a range successor: all occurrences of a block
stand together in the suffix array, and a wavelet tree over that array finds the
smallest position after the block's own.  Each candidate is then extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.store import id_and_text, slices

SHORTEST = 24
FEWEST_PERIODS = 3
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
#: A run of 24 words or more repeats a block of this length within a period.
LEAST_BLOCK = 8


def repeats_a_block(words: np.ndarray) -> bool:
    """False only if all blocks of ``LEAST_BLOCK`` words are different, so that there is no run."""
    hashed = np.zeros(max(0, len(words) - LEAST_BLOCK + 1), np.uint64)
    for k in range(LEAST_BLOCK):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(hashed)].astype(np.uint64)
    hashed.sort()
    return bool((hashed[1:] == hashed[:-1]).any())


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: numbers that order, and tell apart, the blocks of 2**k words from each place on.

    Blocks end with the text.  The last level tells all places apart, or its blocks
    are as long as the text.
    """
    names, size = [np.unique(words, return_inverse=True)[1].astype(np.int32) + 1], 1
    while size < len(words) and names[-1].max() < len(words):
        after = np.zeros(len(words), np.int64)
        after[:-size] = names[-1][size:]
        names.append(np.unique(names[-1].astype(np.int64) << 32 | after, return_inverse=True)[1].astype(np.int32) + 1)
        size *= 2
    return names


def common_length(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """Number of equal words from the places ``a`` and ``b`` on, or before them if ``back``; a < b."""
    n, length = len(names[0]), np.zeros(len(a), np.int64)
    for k in [len(names) - 1, *range(len(names) - 1, -1, -1)]:
        while True:
            if back:
                x, y = a - length - (1 << k), b - length - (1 << k)
            else:
                x, y = a + length, b + length
            inside = (x >= 0) & (y + (1 << k) <= n)
            same = inside & (names[k][np.where(inside, x, 0)] == names[k][np.where(inside, y, 0)])
            length += same.astype(np.int64) << k
            if k < len(names) - 1 or not same.any():
                break
    return length


class WaveletTree:
    """Bits of a permutation, level by level from the highest, with the zeros of each level moved to the front."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~one, dtype=np.int32)))
            values = np.concatenate([values[~one], values[one]])

    def _step(self, level: int, low: np.ndarray, high: np.ndarray, one: np.ndarray):
        zeros = self.zeros[level]
        return (np.where(one, zeros[-1] + low - zeros[low], zeros[low]),
                np.where(one, zeros[-1] + high - zeros[high], zeros[high]))

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Smallest entry above ``value`` in each range [low, high), where ``value`` is an entry; -1 if none."""
        rank, a, b = np.zeros(len(low), np.int64), low, high  # entries up to value, then the one of the next rank
        for level in range(self.bits):
            one = (value >> self.bits - 1 - level & 1).astype(bool)
            rank += np.where(one, self.zeros[level][b] - self.zeros[level][a], 0)
            a, b = self._step(level, a, b, one)
        rank += 1
        found, a, b, missing = np.zeros(len(low), np.int64), low, high, rank >= high - low
        for level in range(self.bits):
            left = self.zeros[level][b] - self.zeros[level][a]
            one = rank >= left
            rank = np.where(one, rank - left, rank)
            found = found << 1 | one
            a, b = self._step(level, a, b, one)
        return np.where(missing, -1, found)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of numbers, by start, then period.

    A run has a smallest period q, is max(24, 3q) words long or longer, and no word beside it continues the period.
    """
    n, found = len(words), [np.zeros((0, 3), np.int64)]
    if n < SHORTEST or not repeats_a_block(words):
        return found[0]
    names = block_names(words)
    order = np.argsort(names[-1], kind="stable")
    shared = common_length(names, np.minimum(order[1:], order[:-1]), np.maximum(order[1:], order[:-1]))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    tree = WaveletTree(order)
    size, step = LEAST_BLOCK, LEAST_BLOCK
    while size <= max(LEAST_BLOCK, 3 * n // (2 * FEWEST_PERIODS)):
        edges = np.concatenate([[0], np.flatnonzero(shared < size) + 1, [n]])
        blocks = np.arange(0, n - size + 1, step)
        group = np.searchsorted(edges, place[blocks], "right")
        low, high = edges[group - 1], edges[group]
        several = high - low > 1
        if not several.any() and size > LEAST_BLOCK and (shared < size).all():
            break  # longer blocks do not repeat either
        blocks = blocks[several]
        after = tree.successor(low[several], high[several], blocks)
        near = (after >= 0) & (after - blocks <= size)
        a, b = blocks[near], after[near]
        before = common_length(names, a, b, back=True)
        length = before + b - a + common_length(names, a, b)
        found.append(np.stack([a - before, length, b - a], axis=1)[length >= np.maximum(SHORTEST, FEWEST_PERIODS * (b - a))])
        # lengths 8, 12, 16, 24, 32, ...: the step keeps a whole block and its copy inside every run of three periods
        size, step = (3 * size // 2, size // 2) if size & (size - 1) == 0 else (4 * size // 3, 2 * size // 3)
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``df``.

    ``runs`` lists start, length and period in words; ``collapsed`` is the text with
    one period of each run, its words joined by single spaces.  Words that a run holds
    after its first period go, even if another run begins with them.  Null and blank texts
    have no runs and collapse to an empty text.  A text is worked on as a whole, which
    takes about 300 bytes a word if it repeats itself.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, texts = [], []
            for text in batch["text"].to_pylist():
                words = (text or "").encode().split()
                own = find_runs(pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy())
                if len(own):
                    start, length, period = own.T
                    inside = np.zeros(len(words) + 1, np.int64)
                    np.add.at(inside, start + period, 1)
                    np.add.at(inside, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0).tolist()]
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in own.tolist()])
                texts.append(b" ".join(words).decode())
            yield pa.record_batch([batch["doc_id"], pa.array(runs, RUNS), pa.array(texts)],
                                  names=["doc_id", "runs", "collapsed"])

    return id_and_text(df, id_col, text_col).mapInArrow(
        collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(df: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and the collapsed text."""
    found = collapse_runs(df)
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("s"), (-r["period"]).alias("q"), r.alias("run")))
    best = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[
        r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
