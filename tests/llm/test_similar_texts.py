"""The similarity join of texts against all pairs."""

import numpy as np
import pytest

from martlet.llm import similar_texts


def groups(rows, size, similarity):
    """(doc_id, set size, smallest linked id) by comparing all pairs; ids are unique."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    close = [(a, b) for a in sets for b in sets if a < b and min(len(sets[a]), len(sets[b])) * 2 > max(
        len(sets[a]), len(sets[b])) and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in close:
            least[a] = least[b] = min(least[a], least[b])
    return sorted((i, len(sets[i]), least[i]) for i in sets)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies of one text in chains, a passage that all share, copies, and odd ones."""
    rng = np.random.default_rng(7)
    fresh = lambda n: [f"w{i}" for i in rng.integers(0, 10 ** 6, n)]
    shared, base = fresh(30), fresh(60)
    texts = [None, "", " \n\t", "one", "ONE", "one two three four five six seven eight", "one two three four five six seven"]
    texts += [" ".join(shared + fresh(n)) for n in (2, 2, 3, 5, 9, 30, 30)]
    for _ in range(40):
        base = list(base)
        base[rng.integers(0, len(base))] = fresh(1)[0]
        texts += [" ".join(base), " ".join(base[:rng.integers(40, 61)])]
    return list(enumerate([*texts, texts[9], texts[9].upper(), "x " * 4000, " ".join(fresh(200_000))]))


@pytest.mark.parametrize("size, similarity", [(5, 80), (2, 60)])
def test_groups_equal_all_pairs(spark, rows, size, similarity):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "key")
    found = similar_texts.similar_texts(df.selectExpr("*", "1 AS signature"), size, similarity, text_col="key")
    assert sorted(map(tuple, found.collect())) == groups(rows, size, similarity)


def test_repeated_rows_and_no_rows(spark):
    rows = [(3, "a b c"), (3, "a b c"), (1, "A  b c"), (None, "a b c"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_texts.similar_texts(df).collect()
    assert sorted(r.component_id for r in found if r.n_shingles) == [1] * 4 and len(found) == 5
    assert similar_texts.similar_texts(df.limit(0)).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        a = np.unique(rng.integers(0, 1 << 63, rng.integers(4, 300)).astype(np.uint64))
        gone = rng.integers(0, len(a) // 5 + 1)
        b = np.unique(np.append(a[gone:], rng.integers(0, 1 << 63, rng.integers(0, 3)).astype(np.uint64)))
        often = [(s % np.uint64(9)).astype(np.int64) for s in (a, b)]
        if similar_texts.similar(a, b, 80) and not np.array_equal(a, b):
            assert np.intersect1d(similar_texts.signatures(a, often[0]), similar_texts.signatures(b, often[1])).size
            sketches = [similar_texts.parity_sketch(s).view(np.uint64) for s in (a, b)]
            differ = np.bitwise_count(sketches[0] ^ sketches[1]).sum()
            assert differ <= len(np.setxor1d(a, b))
