"""Language identification by logistic regression on character n-grams.

A text becomes TF-IDF weights of its hashed n-grams of one to three letters.  A
sparse multinomial model is trained on them with the follow-the-regularised-leader
rule under elastic-net penalties; its confidence is then calibrated by one
temperature, fitted on texts that the training has not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.store import read_columns, slices

FEATURES = 1 << 15
#: Texts a language on which the model is fitted, about; they are drawn by the hash of their id.
FIT_TEXTS = 1000
UNDETERMINED = "und"
LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
#: Odd factors that spread n-grams over the features.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
PIECE = 1 << 20


def ngrams(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in a text; all zero if it has no letter."""
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, max(len(text), 1), PIECE):  # pieces overlap by two characters, the reach of an n-gram
        codes = np.frombuffer(text[max(0, start - 2):start + PIECE].lower().encode("utf-32-le", "replace"), "<u4")
        codes = np.where(LETTER[codes], codes, 0).astype(np.uint64)
        codes = codes[(codes > 0) | (np.append(1, codes[:-1]) > 0)]
        if not codes.any():
            continue
        grams = codes * FACTORS[0]
        for n in range(3):
            if n:
                grams = grams[:-1] * FACTORS[n] + codes[n:] * FACTORS[0]
            counts += np.bincount((grams ^ grams >> np.uint64(31)) * FACTORS[1] >> np.uint64(49), minlength=FEATURES)
    return counts


def weights(places: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf[places]
    return (x / max(np.sqrt((x * x).sum()), 1e-9)).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 0.5, beta: float = 1.0,
             l1: float = 0.002, l2: float = 0.01, rounds: int = 2) -> np.ndarray:
    """Weights (features, classes) from rows of (places, values, class), one row at a time."""
    z, n = np.zeros((2, FEATURES, classes), np.float32)

    def current(z, n):
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / rate + l2)).astype(np.float32)

    for _ in range(rounds):
        for places, x, label in rows:
            own_z, own_n = z[places], n[places]
            w = current(own_z, own_n)
            error = softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[places] = own_z + g - (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / rate * w
            n[places] = own_n + g * g
    return current(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes held-back labels most likely."""
    best = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 5, 60), key=best)) if len(labels) else 1.0


def _with_counts(df: DataFrame, schema: str, make) -> DataFrame:
    """Run ``make(batch, n-grams)`` over slices of a table with a column text.

    The n-grams of a text are (places, counts) of those that occur, so many short texts need little memory.
    """
    def occurring(text):
        counts = ngrams(text or "")
        places = np.flatnonzero(counts)
        return places, counts[places]

    def run(batches):
        for batch in slices(batches):
            yield make(batch, [occurring(text) for text in batch.column("text").to_pylist()])

    return df.mapInArrow(run, schema)


def predict_languages(df: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang", fit_texts: int = FIT_TEXTS) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, learning from rows where ``learn`` holds and the language is known.

    N-gram document frequencies cover all rows that may be learned from; the
    model is fitted on ``fit_texts`` of them a language.  Texts that are null or
    have no letter are ``und`` with score 0, as is everything if no row can be
    learned from.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                     F.col(lang_col).cast("string").alias("lang"), learn.alias("learn"))
    known = rows.filter(F.col("learn") & F.col("lang").isNotNull())

    def frequencies(batches):
        total, seen = np.zeros(FEATURES, np.int64), 0
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                total += ngrams(text or "") > 0
            seen += batch.num_rows
        places = np.append(-1, np.flatnonzero(total))  # place -1 carries the number of texts
        yield pa.record_batch([pa.array(places), pa.array(np.append(seen, total[places[1:]]))], names=["place", "n"])

    idf = np.zeros(FEATURES, np.int64)
    texts = 0
    for r in known.select("text").mapInArrow(frequencies, "place long, n long").groupBy("place").agg(
            F.sum("n").alias("n")).collect():
        if r.place < 0:
            texts = r.n
        else:
            idf[r.place] = r.n
    idf = np.log((1 + texts) / (1 + idf)) + 1

    per_language = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / float(1 << 20)
    some = known.join(F.broadcast(per_language), "lang").filter(draw < fit_texts / F.col("n"))

    def packed(batch, grams):
        return pa.record_batch([batch.column("lang"), pa.array([p.astype("<u2").tobytes() for p, _ in grams]),
                                pa.array([np.minimum(c, 65535).astype("<u2").tobytes() for _, c in grams])],
                               names=["lang", "places", "counts"])

    sample = _with_counts(some.select("lang", "text"), "lang string, places binary, counts binary", packed).collect()
    languages = sorted({r.lang for r in sample})
    data = []
    for r in sample:
        places = np.frombuffer(r.places, "<u2").astype(np.int64)
        data.append((places, weights(places, np.frombuffer(r.counts, "<u2"), idf), languages.index(r.lang)))
    order = np.random.default_rng(7).permutation(len(data))
    held = [data[i] for i in order[::5]]
    w = fit_ftrl([data[i] for k, i in enumerate(order) if k % 5], max(len(languages), 1))
    heat = fit_temperature(np.array([x @ w[p] for p, x, _ in held]), np.array([y for _, _, y in held], int))
    model = spark.sparkContext.broadcast((idf, w, heat, languages))

    def predict(batch, grams):
        idf, w, heat, languages = model.value
        best, score = [], []
        for places, counts in grams:
            if len(places) and languages:
                p = softmax(weights(places, counts, idf) @ w[places] / heat)
                best.append(languages[int(p.argmax())])
                score.append(min(float(p.max()), 1.0))
            else:
                best.append(UNDETERMINED)
                score.append(0.0)
        return pa.record_batch([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                               names=["doc_id", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return _with_counts(rows.select("doc_id", "text"), f"doc_id {kind}, lang_pred string, score double", predict)


def id_remainder(n: int) -> Column:
    """CRC-32 of the document id's text modulo ``n``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents; a third of them is held out from the training."""
    found = predict_languages(read_columns(spark, root, "documents", ["doc_id", "text", "lang"]), id_remainder(3) != 1)
    return found.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")
