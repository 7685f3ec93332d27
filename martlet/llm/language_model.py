"""Scoring texts with a small causal self-attention model over subword ids.

The model predicts the class of the next subword from the classes before it; the
subword within its class follows the counts of the whole training corpus, so
their product is a proper probability.  Frequent subwords have classes of their
own, the others are grouped by the company they keep.

A text is scored in windows of ``2 * STEP`` positions that overlap by half: the
first half is context, and each position of the second half is scored once, under
a causal mask, many windows at a time.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from martlet.llm.language_id import id_remainder
from martlet.llm.store import read_columns, slices, write_and_reread
from martlet.llm.tokens import encoder, tokenizer_file

STEP = 32
WIDTH = 32
#: Frequent subwords with a class of their own, and groups of the others.
SINGLE, GROUPS = 160, 64
CLASSES = SINGLE + GROUPS
#: Branches that the classes and the end of a text are dealt to, each with as many classes as there are branches.
BRANCHES = 15
#: Shares of the training texts; after each, the weights that the partitions have fitted are averaged.
ROUNDS = 4
#: Partitions that add up fitted weights before the driver does.
ADDERS = 8
#: Most frequent words whose counts go to every task; the others are counted by a join.
COMMON_WORDS = 1 << 17
WINDOWS_AT_ONCE = 64

SCORED = "row long, doc_id long, n_tokens long, n_common long, common_score double, score double, rare array<string>"


def windows_of(classes: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs, known, places): windows over many texts, and where each scored position lies in the stream.

    ``inputs`` has the class before each position, ``known`` marks real positions
    that may be attended to, and a place is -1 in the padding behind a text.
    """
    rows = -(-lengths // STEP)
    first = np.cumsum(rows) - rows
    starts = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), rows)
    offset = (np.arange(rows.sum()) - first[text])[:, None] * STEP + np.arange(STEP)
    places = np.where(offset < lengths[text, None], starts[text, None] + offset, -1)
    before = np.where(offset > 0, classes[np.maximum(places - 1, 0)], end)
    earlier = np.vstack([np.full((1, STEP), end), before[:-1]])
    inside = np.repeat(offset[:, :1] > 0, STEP, axis=1)
    return np.hstack([earlier, before]), np.hstack([inside, places >= 0]), places


def times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` as one large product, which numpy would otherwise split by window."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], weights.shape[1])


class Attention:
    """One causal self-attention layer with a residual, over class embeddings.

    A class is chosen in two steps, first its branch and then its place in the branch, each by
    a softmax over the layer's output.  That gives every class a probability of its own, but a
    known class needs the logits of one branch only.

    Keys, queries and values are linear in the embeddings, so their weights are multiplied
    with each other instead of with every position.
    """

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        make = lambda scale, *shape: (rng.standard_normal(shape) / np.sqrt(scale)).astype(np.float32)
        self.p = {"embed": make(CLASSES, CLASSES + 1, WIDTH), "place": make(200 * STEP, 2 * STEP, WIDTH),
                  "q": make(WIDTH, WIDTH, WIDTH), "k": make(WIDTH, WIDTH, WIDTH), "v": make(WIDTH, WIDTH, WIDTH),
                  # of the branches, then of each branch's classes
                  "out": make(2 * WIDTH, 1 + BRANCHES, BRANCHES, 2 * WIDTH + 1)}
        self.p["out"][..., -1] = 0  # the bias
        #: by key and position: later keys are hidden
        self.hidden = np.tril(np.full((2 * STEP, 2 * STEP), -1e9, np.float32), -1)[:, STEP:]

    def forward(self, inputs: np.ndarray, known: np.ndarray) -> tuple:
        """Each scored position's embedding, the mean one that it attends to and a 1; and what the gradients need."""
        p = self.p
        x = p["embed"].take(inputs, 0)
        x += p["place"]
        q = times(x[:, STEP:], p["q"] @ p["k"].T * np.float32(WIDTH ** -0.5))
        a = x @ np.ascontiguousarray(q.transpose(0, 2, 1))
        a += self.hidden
        a[~known] = -1e4  # padding and other texts
        a -= a.max(1, keepdims=True)
        np.exp(a, out=a)
        total = a.sum(1)[..., None]
        h = np.ones((len(x), STEP, 2 * WIDTH + 1), np.float32)
        h[..., :WIDTH] = x[:, STEP:]
        np.divide(a.transpose(0, 2, 1) @ x, total, out=h[..., WIDTH:-1])
        return h, (x, q, a, total)

    def choices(self, h: np.ndarray, targets: np.ndarray) -> tuple:
        """Logits by choice and position, first of the branches and then in the target's branch, for sorted ``targets``.

        Also the chosen ones, the weights, and each branch's positions.
        """
        out = self.p["out"]
        weights = np.concatenate([out[..., :WIDTH], times(out[..., WIDTH:-1], self.p["v"].T), out[..., -1:]], axis=-1)
        ends = np.searchsorted(targets, np.arange(BRANCHES + 1) * BRANCHES).tolist()
        parts = [(i + 1, slice(a, b)) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        logits = np.empty((BRANCHES, 2, len(h)), np.float32)
        logits[:, 0] = weights[0] @ h.T
        for i, rows in parts:
            logits[:, 1, rows] = weights[i] @ h[rows].T
        logits = logits.reshape(BRANCHES, -1)
        logits -= logits.max(0)
        return logits, (np.concatenate(np.divmod(targets, BRANCHES)), np.arange(2 * len(h))), weights, parts

    def log_likelihood(self, inputs: np.ndarray, known: np.ndarray, targets: np.ndarray) -> np.ndarray:
        order = np.argsort(targets.astype(np.int16), axis=None, kind="stable")
        h = self.forward(inputs, known)[0].reshape(-1, 2 * WIDTH + 1).take(order, 0)
        logits, chosen, _, _ = self.choices(h, targets.ravel()[order])
        found, result = logits[chosen], np.empty(len(order), np.float32)
        found -= np.log(np.exp(logits, out=logits).sum(0))
        result[order] = found.reshape(2, -1).sum(0)
        return result.reshape(targets.shape)

    def gradients(self, inputs: np.ndarray, known: np.ndarray, targets: np.ndarray, weight: np.ndarray) -> dict:
        p, (h, (x, q, a, total)) = self.p, self.forward(inputs, known)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        order = np.argsort(targets.astype(np.int16), axis=None, kind="stable")
        by_target, share = flat(h).take(order, 0), np.tile(weight.ravel()[order] / max(weight.sum(), 1), 2)
        d, chosen, weights, parts = self.choices(by_target, targets.ravel()[order])
        np.exp(d, out=d)
        d *= share / d.sum(0)
        d[chosen] -= share
        d = d.reshape(BRANCHES, 2, -1)
        dout, back = np.zeros_like(weights), d[:, 0].T @ weights[0]
        dout[0] = d[:, 0] @ by_target
        for i, rows in parts:
            dout[i] = d[:, 1, rows] @ by_target[rows]
            back[rows] += d[:, 1, rows].T @ weights[i]
        dh, mixed = np.empty_like(h), dout[..., WIDTH:-1]
        flat(dh)[order] = back
        g = {"out": np.concatenate([dout[..., :WIDTH], times(mixed, p["v"]), dout[..., -1:]], axis=-1),
             "v": flat(mixed).T @ flat(p["out"][..., WIDTH:-1])}
        dz = dh[..., WIDTH:-1] / total
        da = x @ np.ascontiguousarray(dz.transpose(0, 2, 1))
        da -= np.einsum("bij,bij->bi", dz, h[..., WIDTH:-1])[:, None]
        da *= a
        dx = a @ dz
        dx += da @ q
        dq, scale = da.transpose(0, 2, 1) @ x, np.float32(WIDTH ** -0.5)
        dx[:, STEP:] += times(dq, p["k"] @ p["q"].T * scale)
        dx[:, STEP:] += dh[..., :WIDTH]
        both = flat(x[:, STEP:]).T @ flat(dq) * scale
        g["q"], g["k"], g["place"], g["embed"] = both @ p["k"], both.T @ p["q"], dx.sum(0), np.zeros_like(p["embed"])
        order = np.argsort(inputs.astype(np.int16), axis=None, kind="stable")
        seen = inputs.ravel()[order]
        first = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
        g["embed"][seen[first]] = np.add.reduceat(flat(dx).take(order, 0), first)
        return g

    def fit(self, chunks: Iterator[tuple], rate: float, batch: int = 32) -> int:
        """One pass of Adam over chunks of windows, shuffled in each; returns the number of positions."""
        flat = np.concatenate([v.ravel() for v in self.p.values()])
        parts = np.split(flat, np.cumsum([v.size for v in self.p.values()])[:-1])
        self.p = {k: part.reshape(v.shape) for (k, v), part in zip(self.p.items(), parts)}  # views of ``flat``
        mean, square = np.zeros_like(flat), np.zeros_like(flat)
        rng, t, seen = np.random.default_rng(5), 0, 0
        for inputs, known, targets, weight in chunks:
            order = rng.permutation(len(inputs))
            seen += int(weight.sum(dtype=float))
            for a in range(0, len(order), batch):
                at, t = order[a:a + batch], t + 1
                found = self.gradients(inputs[at], known[at], targets[at], weight[at])
                g = np.concatenate([found[k].ravel() for k in self.p])
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                flat -= rate / (1 - 0.9 ** t) * mean / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
        return seen


def frequent_subwords(counts: np.ndarray) -> np.ndarray:
    """The class of each frequent subword, and SINGLE for the others and the end of a text."""
    own = np.full(len(counts) + 1, SINGLE)
    own[np.argsort(-counts, kind="stable")[:SINGLE]] = np.arange(min(SINGLE, len(counts)))
    return own


def count_company(encoded: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often each subword has each frequent one among the two before and the two behind it, over all texts."""
    width = 2 * (SINGLE + 1)

    def count(batches):
        company = np.zeros(len(own) * width, np.int32)
        for ids, lengths in texts_of(batches):
            stream = np.insert(ids, np.cumsum(lengths), len(own) - 1)  # two ends keep texts apart
            for shift, side in ((1, 0), (2, 0), (-1, 1), (-2, 1)):
                np.add.at(company, stream * width + side * (SINGLE + 1) + own[np.roll(stream, shift)], np.int32(1))
        at = np.flatnonzero(company)
        for a in range(0, len(at), 1 << 18):
            part = at[a:a + (1 << 18)]
            yield pa.record_batch([pa.array(part), pa.array(company[part].astype(np.int64))], names=["place", "n"])

    found = encoded.select("ids").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    company = np.zeros(len(own) * width, np.float32)
    company[found["place"].to_numpy()] = found["n"].to_numpy()
    return company.reshape(len(own), width)


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, lengths) of stored texts, some at a time."""
    for batch in slices(batches, "ids"):
        texts = batch.column("ids").to_pylist()
        yield np.frombuffer(b"".join(texts), "<u4").astype(np.int64), np.array([len(x) // 4 for x in texts], np.int64)


def like_neighbours(company: np.ndarray, counts: np.ndarray, groups: int) -> np.ndarray:
    """How near each row of ``company`` is to each group: k-means by the shares of the neighbours, from the most frequent rows."""
    x = np.sqrt(company / company.sum(1, keepdims=True))
    centres = x[np.argsort(-counts, kind="stable")[:groups]]
    for _ in range(8):
        near = x @ centres.T - (centres ** 2).sum(1) / 2
        nearest = near.argmax(1)
        for i in np.unique(nearest):
            centres[i] = np.average(x[nearest == i], axis=0, weights=1 + counts[nearest == i])
    return near


def group_subwords(counts: np.ndarray, company: np.ndarray) -> np.ndarray:
    """A class for each subword: its own for the most frequent, a group of like neighbours for the others."""
    own = frequent_subwords(counts)
    classes = np.where(own[:-1] < SINGLE, own[:-1], CLASSES - 1)
    seen = np.flatnonzero((company.sum(1) > 0)[:-1] & (own[:-1] == SINGLE))
    if len(seen) <= GROUPS:
        return classes
    classes[seen] = SINGLE + like_neighbours(company[seen], counts[seen], GROUPS).argmax(1)
    return classes


def branch_classes(classes: np.ndarray, counts: np.ndarray, company: np.ndarray) -> np.ndarray:
    """``classes`` numbered anew by branch: frequent ones first, each goes to the nearest branch that has room."""
    total = np.full((CLASSES + 1, company.shape[1]), 1e-3, np.float32)
    np.add.at(total, classes, company)
    often = np.bincount(classes, counts, CLASSES + 1)
    near, number, size = like_neighbours(total, often, BRANCHES), np.zeros(CLASSES + 1, np.int64), np.zeros(BRANCHES, np.int64)
    for i in np.argsort(-often, kind="stable"):
        branch = np.where(size < BRANCHES, near[i], -np.inf).argmax()
        number[i] = branch * BRANCHES + size[branch]
        size[branch] += 1
    return number[classes]


class Scorer:
    """The fitted model with its corpus counts; scores slices of a text column."""

    def __init__(self, counts: np.ndarray, company: np.ndarray):
        classes = np.append(group_subwords(counts, company), CLASSES)  # the end of a text has a class of its own
        inside = np.append(counts + 1.0, 1.0)
        self.classes = branch_classes(classes, inside, company)
        self.within = np.log(inside / np.bincount(self.classes, inside)[self.classes])
        self.model = Attention()
        self.fitted = 0

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> tuple:
        own = self.classes[ids]
        inputs, known, places = windows_of(own, lengths, self.classes[-1])
        return inputs, known, own[np.maximum(places, 0)], (places >= 0).astype(np.float32)

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of each text, from all texts' ids one after another; each ends with the end id."""
        own = self.classes[ids]
        inputs, known, places = windows_of(own, lengths, self.classes[-1])
        total = self.within[ids]
        for a in range(0, len(inputs), WINDOWS_AT_ONCE):
            at = places[a:a + WINDOWS_AT_ONCE]
            found = self.model.log_likelihood(inputs[a:a + WINDOWS_AT_ONCE], known[a:a + WINDOWS_AT_ONCE],
                                              own[np.maximum(at, 0)])
            total[at[at >= 0]] += found[at >= 0]
        return np.add.reduceat(total, np.cumsum(lengths) - lengths) / np.log(10)


def encode_texts(df: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``df`` with the ids of every text, the end id behind them, and a round; the texts are dealt to the rounds in turn."""
    def encode(batches):
        row = 0
        for batch in slices(batches):
            ids, lengths = encoder(tokenizer).encode(batch.column("text"), end)
            ids, cuts = ids.astype("<u4"), np.cumsum(lengths)
            yield pa.record_batch([*batch.columns, pa.array([ids[a:b].tobytes() for a, b in zip(cuts - lengths, cuts)], pa.binary()),
                                   pa.array((row + np.arange(len(cuts))) % ROUNDS, pa.int32())],
                                  names=[*batch.schema.names, "ids", "round"])
            row += len(cuts)

    return df.mapInArrow(encode, StructType([*df.schema, StructField("ids", BinaryType()), StructField("round", IntegerType())]))


def fit_scorer(encoded: DataFrame, counts: np.ndarray) -> Scorer:
    """The model fitted on all texts of ``encoded`` (ids, round).

    In each round every partition fits the weights on its texts of that round, and
    their mean by number of positions goes into the next round.
    """
    scorer = Scorer(counts, count_company(encoded, frequent_subwords(counts)))

    def add(batches):
        total, seen = 0, 0
        for batch in batches:
            for weights, n in zip(batch.column("weights").to_pylist(), batch.column("n").to_pylist()):
                total, seen = total + np.frombuffer(weights), seen + n
        if seen:
            yield pa.record_batch([pa.array([total.tobytes()]), pa.array([seen])], names=["weights", "n"])

    for i in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(scorer)

        def fit(batches, shared=shared, rate=0.004 * (1 - i / ROUNDS)):
            own = copy.deepcopy(shared.value)
            seen = own.model.fit((own.windows(*texts) for texts in texts_of(batches)), rate)
            if seen:
                weights = np.concatenate([v.ravel() for v in own.model.p.values()]).astype(float) * seen
                yield pa.record_batch([pa.array([weights.tobytes()]), pa.array([seen])], names=["weights", "n"])

        kind = "weights binary, n long"
        parts = encoded.filter(F.col("round") == i).select("ids").mapInArrow(fit, kind).repartition(ADDERS).mapInArrow(
            add, kind).collect()
        if seen := sum(r.n for r in parts):
            mean, at = sum(np.frombuffer(r.weights) for r in parts) / seen, 0
            for k, v in scorer.model.p.items():
                scorer.model.p[k] = mean[at:at + v.size].reshape(v.shape).astype(np.float32)
                at += v.size
            scorer.fitted += seen
    return scorer


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, A-Z in lower case, and the number of each text's words."""
    spaced = pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), "[\t-\r]", " ")
    parts = pc.split_pattern(spaced, " ")
    words, text = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    # lower-casing comes last: Arrow's kernel returns broken offsets for sliced arrays
    words = pc.ascii_lower(words.filter(real))
    return words, np.bincount(text[real.to_numpy(zero_copy_only=False)], minlength=len(texts))


def score_texts(df: DataFrame, learn: Column, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Learns from the rows where ``learn`` holds.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of add-one word frequencies over
    words and one end token.  A null text is empty: it has only its end token.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                     learn.alias("learn"))
    known = rows.filter("learn")

    def count_words(batches):
        for batch in slices(batches, max_bytes=16 << 20):
            found = words_of(batch.column("text"))[0].value_counts()
            yield pa.record_batch([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

    counts = known.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = write_and_reread(counts, "word-counts")
    texts, (words, distinct) = known.count(), counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, vocabulary = words + texts, distinct + (texts > 0)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()

    def count_subwords(batches):
        enc, total = encoder(tokenizer), 0
        for batch in slices(batches, "word"):
            ids, lengths = enc.encode(batch.column("word"))
            total = total + np.bincount(ids, np.repeat(batch.column("n").to_numpy(), lengths), len(enc.byte_lengths))
        if np.any(total):
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at), pa.array(total[at].astype(np.int64))], names=["id", "n"])

    subwords = np.zeros(len(encoder(tokenizer).byte_lengths), np.int64)
    for r in counts.mapInArrow(count_subwords, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        subwords[r.id] = r.n
    end = len(subwords)

    encoded = write_and_reread(encode_texts(rows, tokenizer, end), "text-ids")
    common_words = pa.array(common["word"], pa.large_string())
    shared = spark.sparkContext.broadcast((fit_scorer(encoded.filter("learn"), subwords),
                                           common_words, np.log10(common["n"].to_numpy(float) + 1)))

    def score(batches):
        scorer, common_words, common_logs = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            found, n = words_of(batch.column("text"))
            coded = found.dictionary_encode()
            place = pc.index_in(coded.dictionary, value_set=common_words).fill_null(-1).to_numpy()
            place = np.append(place, -1)[coded.indices.to_numpy()] if len(found) else np.zeros(0, int)
            text, is_common = np.repeat(np.arange(len(n)), n), place >= 0
            logs = np.bincount(text[is_common], common_logs[place[is_common]], len(n)) if len(common_logs) else np.zeros(len(n))
            n_common = np.bincount(text[is_common], minlength=len(n))
            rare = found.filter(pa.array(~is_common)).cast(pa.string())
            ends = np.append(0, np.cumsum(n - n_common)).astype(np.int32)
            scores = np.concatenate([scorer.score(*texts) for texts in texts_of([batch])])
            yield pa.record_batch([
                pa.array(row + np.arange(len(n))), batch.column("doc_id"), pa.array(n + 1), pa.array(n_common),
                pa.array(logs.astype(float)), pa.array(scores), pa.ListArray.from_arrays(pa.array(ends), rare)],
                names=[x.split()[0] for x in SCORED.split(", ")])
            row += len(n)

    scored = write_and_reread(encoded.select("doc_id", "text", "ids").mapInArrow(score, SCORED), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"))
    none = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", none) + int(texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", none) + float(np.log10(texts + 1))
         - F.col("n_tokens") * float(np.log10(train_tokens + vocabulary + 1))).alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from the training."""
    found = score_texts(read_columns(spark, root, "documents", ["doc_id", "text"]), id_remainder(7) != 2,
                        tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
