"""Run detection against a comparison of every period at every place."""

import numpy as np

from martlet.llm.periodic_runs import collapse_runs, find_runs, run_digests


def all_runs(words):
    """(start, length, period) by trying each period; multiples of a smaller one are left out."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            if end > at and length >= max(24, 3 * q) and not any(
                    s == at and n == length and q % p == 0 for s, n, p in found):
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_all_periods():
    rng = np.random.default_rng(5)
    for trial in range(600):
        words = rng.integers(0, rng.integers(1, 6), rng.integers(0, 150))
        for _ in range(trial % 4 if len(words) else 0):  # periodic passages, which may overlap
            start = int(rng.integers(0, len(words)))
            period = int(rng.integers(1, (len(words) - start) // 3 + 2))
            for i in range(start, int(rng.integers(start, len(words) + 1))):
                words[i] = words[start + (i - start) % period]
        assert list(map(tuple, find_runs(words).tolist())) == all_runs(words.tolist())


def test_collapsed_texts(spark):
    long_text = " ".join(map(str, range(300_000))) + " so it goes" * 100_000
    rows = [(1, "start " + "Ab cd\n" * 12 + "end"), (2, None), (3, " \t"), (4, "a b c"), (5, "x " * 23), (6, "x " * 24),
            (6, "x " * 24), (None, "été " * 30), (7, long_text)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS runs")
    found = {r.doc_id: r for r in collapse_runs(df).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 24, 2)] and found[1].collapsed == "start Ab cd end"
    assert all(not found[i].runs for i in (2, 3, 4, 5)) and found[2].collapsed == found[3].collapsed == ""
    assert (found[6].collapsed, found[None].collapsed) == ("x", "été")
    assert [tuple(r) for r in found[7].runs] == [(300_000, 300_000, 3)]
    best = {r.doc_id: r for r in run_digests(df).collect()}
    assert (best[1].start, best[1].length, best[1].period, best[1].exponent_milli) == (1, 24, 2, 12_000)
    assert best[4].start is None and best[4].n_runs == 0 and best[4].runs_sha256
    assert run_digests(df.limit(0)).count() == 0
