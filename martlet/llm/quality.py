"""Repetition coverage: how much of a text lies inside repeated word sequences and lines.

Each word is hashed once.  Hashes of longer windows roll up from shorter ones in
numpy, equal windows are found by sorting, and the characters of all words
inside any repeated window are added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martlet.llm.store import id_and_text, read_columns, slices

#: Largest accepted share of word characters inside repeated windows, by words in a window.
MOST_REPEATED = {5: 0.40, 8: 0.35, 10: 0.30}
MOST_IN_REPEATED_LINES = 0.35
LEAST_WORDS = 20
#: Largest accepted percentage of words inside repeated 8-word windows.
MOST_REPEAT_WORDS = 30

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "repeated_line_share double, " + ", ".join(f"repeated_{n}_share double" for n in MOST_REPEATED)
            + ", base_failed boolean, kept boolean")


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, built from halves."""
    if size == 1:
        return hashes
    left = size // 2
    a, b = windows(hashes, left), windows(hashes, size - left)
    rolled = a[:len(b) - left] * FACTOR ** np.uint64(size) + b[left:]
    return rolled ^ (rolled >> np.uint64(29))


def in_repeated(hashes: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that the text holds twice or more, the first one included."""
    inside = np.zeros(len(hashes), bool)
    if len(hashes) <= size:
        return inside
    rolled = windows(hashes, size)
    order = np.argsort(rolled)
    same = rolled[order[1:]] == rolled[order[:-1]]
    if same.any():
        starts = np.union1d(order[1:][same], order[:-1][same])
        steps = np.zeros(len(hashes) + 1, np.int64)
        steps[starts] += 1
        np.subtract.at(steps, starts + size, 1)
        inside = np.cumsum(steps[:-1]) > 0
    return inside


def measure(text: str) -> tuple:
    """The measures of one text, in the order of ``MEASURES`` after the document id."""
    data = text.encode()
    words = data.split()
    if not words:
        return 0, 0, int(SYMBOLS[np.frombuffer(data, np.uint8)].sum()), 0, 0, 0.0, *[0.0] * len(MOST_REPEATED), True, False
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    word_chars = len(text) - (len(data) - int(sizes.sum()))
    seen, n_dup_lines, line_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
            line_chars += len(line)
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    shares, n_repeat_words = [], 0
    for size in MOST_REPEATED:
        inside = in_repeated(hashes, size)
        shares.append(float(sizes[inside].sum() / sizes.sum()))
        if size == 8:
            n_repeat_words = int(inside.sum())
    failed = len(words) < LEAST_WORDS or 100 * n_repeat_words > MOST_REPEAT_WORDS * len(words)
    calm = line_chars <= MOST_IN_REPEATED_LINES * len(text) and all(
        share <= most for share, most in zip(shares, MOST_REPEATED.values()))
    return (len(words), word_chars, int(SYMBOLS[np.frombuffer(data, np.uint8)].sum()), n_dup_lines, n_repeat_words,
            line_chars / len(text), *shares, failed, calm and not failed)


def repetition(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for every row of ``df``.

    ``base_failed`` marks texts that are too short or hold too many repeated
    8-word windows; ``kept`` also asks that no window length and no repeated line
    covers too large a share of the text.  Null and blank texts have no words and
    are not kept.  Words are separated by ASCII white space.
    """
    def run(batches):
        for batch in slices(batches):
            rows = [measure(text or "") for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), *map(pa.array, zip(*rows))]
            yield pa.record_batch(columns, names=[x.split()[0] for x in MEASURES.split(", ")])

    return id_and_text(df, id_col, text_col).mapInArrow(run, MEASURES)


def drop_repetitive(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``df``, all columns as they are, whose text passes every measure."""
    def run(batches):
        for batch in slices(batches, text_col):
            kept = [measure(text or "")[-1] for text in batch.column(text_col).to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return df.mapInArrow(run, df.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and the verdict for all documents."""
    return repetition(read_columns(spark, root, "documents", ["doc_id", "text"]))
