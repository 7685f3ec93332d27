"""Training-data operators against brute-force versions on small rows, odd ones included."""

import gzip
import hashlib
import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martlet.llm import (decontamination, language_id, language_model, packing, personal_data, quality, simhash,
                         token_counts, token_files, warc)
from martlet.llm.store import read_columns
from martlet.llm.tokens import encoder, tokenizer_file

# made-up texts: the mail address, numbers and words belong to nobody
PROSE = "the quick brown fox jumps over the lazy dog while nine small birds sing in a tall green tree by the river"
TEXTS = [None, "", " \n\t", PROSE, PROSE + " today", PROSE.upper(), "word", "a b  c\n\nd\te", "日本語 été naïve",
         "write to ann.lee@example.org or +1 (555) 010-9999, host 10.0.0.1 not 300.1.1.1, card 4111 1111 1111 1111",
         ("same words again and again and again here now " * 12).strip(), "<|endoftext|> it's x's", "y" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts above, one row twice, a null id, and a column whose name an operator uses itself."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i else None, i) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "no id", None, None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def byte_ids(text):
    return encoder(tokenizer_file("byte_bpe_50k.json")).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library():
    rng = np.random.default_rng(1)
    parts = ["a", "The", " ", "  ", "\n", "\t", "é", "'s", "<|endoftext|>", "12", ",", "!!", "\x1c", "\xa0", "İ", "😀", "x.\nY"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 20))) for _ in range(3000)] + [None]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        enc = encoder(tokenizer_file(name))
        ids, counts = enc.encode(pa.array(texts))
        want = [e.ids for e in enc.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_encoder_of_a_file_with_another_normaliser(tmp_path):
    settings = json.loads(open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read())
    settings["normalizer"] = {"type": "NFC"}
    path = tmp_path / "composed.json"
    path.write_text(json.dumps(settings), encoding="utf-8")
    texts = ["Cafe\u0301 au  Lait", None, "", "THE end"]
    enc = encoder(str(path))
    ids, counts = enc.encode(pa.array(texts), end_id=2)
    want = [enc.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_token_counts_with_tiny_chunks(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    found = token_counts.count_tokens(docs, path, limit=10, chunk=20, overlap=1).collect()
    assert len(found) == docs.count()
    want = {i: len(byte_ids(t)) for i, t in enumerate(TEXTS)} | {None: len(byte_ids("no id"))}
    assert all(r.n_tokens == want[r.doc_id] and r.over_limit == (r.n_tokens > 10) for r in found)
    assert token_counts.count_tokens(empty, path, limit=10).count() == 0


def test_token_files_round_trip(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    found = sorted(token_files.read_token_files(token_files.write_token_files(docs, path, 2)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    at = 0
    for r in found:
        want = byte_ids("no id" if r.doc_id is None else TEXTS[r.doc_id]) + [2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(want), want)
        at += len(want)
    assert token_files.read_token_files(token_files.write_token_files(empty, path, 2)).count() == 0


def test_packing_keeps_every_token_once(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack(docs, path, 2, length=64).collect()
    full = Counter()
    for r in pieces:
        full[r.sequence_id] += r.length
    assert all(n == 64 for s, n in full.items() if s != max(full)) and sorted(full) == list(range(len(full)))
    text = encoder(path).tokenizer.encode(PROSE, add_special_tokens=False).ids + [2]
    own = sorted((r for r in pieces if r.doc_id == 4), key=lambda r: r.start)
    assert sum(r.length for r in own) == own[0].doc_tokens
    assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()[:len(text) - 1] == text[:-1]
    assert packing.pack(empty, path, 2).count() == 0


def test_packing_gives_a_small_source_its_target(spark):
    """1,500 larger sources; the one with targets is packed first, within the first block of sequences."""
    rows = spark.range(6000).selectExpr("id AS doc_id", "'one two three four' AS text", "concat('s', id % 1500) AS source")
    rows = rows.unionByName(spark.createDataFrame([(9999, "word " * 600, "tiny")], rows.schema))
    pieces = packing.pack(rows, tokenizer_file("word_bpe_49k.json"), 2, length=16, targets={"tiny": 1.0}).collect()
    own = [r for r in pieces if r.doc_id == 9999]
    assert sum(r.length for r in own) == 601 and max(r.sequence_id for r in own) < packing.SEQUENCES_A_BLOCK
    assert sum(r.length for r in pieces) == 6000 * 5 + 601


def test_repetition(docs, empty):
    found = {r.doc_id: r for r in quality.repetition(docs).collect()}
    assert found[0].n_words == found[2].n_words == 0 and not found[0].kept
    assert found[3].kept and not found[10].kept and found[10].n_repeat_words == found[10].n_words
    assert {r.doc_id for r in quality.drop_repetitive(docs).collect()} == {3, 4, 5}
    assert quality.repetition(empty).count() == 0


def test_near_duplicates_with_many_shards(docs, empty):
    found = simhash.near_duplicates(docs, shard_points=2).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert all(r.component_id == group[r.doc_id] for r in found if r.doc_id is not None)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("most_in_set", [1000, 0])
def test_benchmark_passages(spark, docs, empty, most_in_set):
    words = PROSE.split()
    items = spark.createDataFrame([(7, " ".join(words[2:17]).title()), (8, "word"), (9, None), (10, "not there at all")],
                                  "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark(docs, items, most_in_set=most_in_set).collect()}
    assert (found[4].n_hit, found[4].items, found[4].contaminated) == (15, ["7"], True)
    assert (found[6].n_hit, found[6].items) == (1, ["8"]) and found[0].n_words == found[0].n_hit == 0
    assert decontamination.find_benchmark(empty, items).count() == 0


def test_personal_data(docs, empty):
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[9] == [("email", "ann.lee@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+1 (555) 010-9999")]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[9] == "write to [EMAIL] or [PHONE], host [IP] not 300.1.1.1, card [CARD]" and clean[0] is None
    assert personal_data.redact(empty).columns == docs.columns


#: A made-up nickname that stands with one made-up address in 30 texts, and alone in one other.
NICKNAMED = [(i, f"text{i} word{i} zorblax mail{i} z@example.org after{i}") for i in range(30)] + [(99, "zorblax alone")]
NICKNAMED += [(i, f"plain text number {i % 300} with after and mail {'more ' * (i % 7)}") for i in range(100, 1600)]


@pytest.mark.parametrize("copies", [0, 1000])
def test_terms_that_reveal_an_entity(spark, copies):
    """Also with one of the texts copied many times, which must not hide the term."""
    rows = NICKNAMED + [(10_000 + i, NICKNAMED[0][1]) for i in range(copies)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = {r.doc_id for r in found if "zorblax" in [s.value for s in r.spans]}
    assert named == {*range(30), 99, *range(10_000, 10_000 + copies)}
    assert all(not r.spans for r in found if 100 <= r.doc_id < 1600)


@pytest.mark.parametrize("n", [1000, 10_000])
def test_chance_reveals_nothing(spark, n):
    """Random words, and a made-up address of its own in every tenth text."""
    rng = np.random.default_rng(6)
    words = [" ".join(f"w{k}" for k in np.minimum(rng.zipf(1.3, 60), 10 ** 6)) for _ in range(n)]
    rows = [(i, text + (f" u{i}@example.org" if i % 10 == 0 else "")) for i, text in enumerate(words)]
    changed = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).filter(
        "doc_id % 10 <> 0 AND size(spans) > 0").count()
    assert changed < 0.01 * n


def test_a_log_with_many_addresses(spark):
    text = " ".join(f"10.0.{i % 250}.{i % 99} é" for i in range(100_000))
    rows = spark.createDataFrame([(1, text), (2, "nothing")], "doc_id long, text string")
    spans = personal_data.find_personal_data(rows).filter("doc_id = 1").first().spans
    assert len(spans) == 100_000 and all(text[s.start:s.end] == s.value for s in spans[::997])
    assert personal_data.redact(rows).filter("doc_id = 1").first().text == " ".join(["[IP] é"] * 100_000)


def test_base_spans_equal_a_plain_scan(spark, docs):
    """All kinds of personal data by Python's regular expressions and checks, on made-up texts."""
    rng = np.random.default_rng(8)
    parts = ["1", "4111111111111111", "55", ".", "-", " ", "+", "(", "@", "a", "x.org", "é", "10.0.0.1", "256", "\n", "%"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(3000)] + TEXTS
    digits = lambda v: re.sub("[^0-9]", "", v)

    def luhn(v):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(v))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    want = {i: [(kind, m.start(), m.end()) for kind, (pattern, holds) in kinds.items()
                for m in re.finditer(pattern, text or "") if holds(m[0])] for i, text in enumerate(texts)}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.entity_spans(df.fillna("", "text")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found} == want


def test_terms_far_from_an_entity_named_once(spark):
    """A made-up nickname at the other end of the only text with a made-up address."""
    rows = [(0, f"Vexomir {PROSE * 3} w@example.org")] + [(i, f"{PROSE * 3} {i % 9}") for i in range(1, 200)]
    rows = spark.createDataFrame([*rows, *((i, PROSE + " more" * i) for i in range(200, 240))], "doc_id long, text string")
    found = personal_data.find_personal_data(rows).collect()
    assert {(r.doc_id, s.value) for r in found for s in r.spans} == {(0, "w@example.org"), (0, "Vexomir")}


def test_archives_and_salvage(spark):
    pages = spark.createDataFrame([(1, "u1", "same"), (2, "u 2", "same"), (3, None, None), (4, "u4", "é" * 500)],
                                  "page_id int, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 4)
    assert bytes(found[4].payload) == ("é" * 500).encode() and found[3].payload_bytes == 0
    records = [warc.record(i, "u", b"payload %d" % i, None, "2024-01-01T00:00:00Z") for i in range(4)]
    damaged = records[0] + records[1][:40] + b"\x1f\x8b\x08junk" + records[2] + zlib.decompress(records[3], 31)
    read = list(warc.salvage(damaged))
    assert [r and r["page_id"] for _, _, r in read] == [0, None, 2, 3]
    assert read[1][:2] == (len(records[0]), len(records[0]) + 47) and read[-1][1] == len(damaged)


def test_archive_members_with_many_records():
    """Deliberately damaged bytes between made-up records of one gzip member, and other digests."""
    plain = [zlib.decompress(warc.record(i, "u", b"payload %d" % i, None, "2024-01-01T00:00:00Z"), 31) for i in range(4)]
    whole = gzip.compress(b"".join(plain))
    assert [r["page_id"] for _, _, r in warc.salvage(whole)] == [0, 1, 2, 3]
    damaged = gzip.compress(plain[0] + b"WARC/1.1 junk" + plain[2])
    read = list(warc.salvage(damaged + whole))
    assert [r and r["page_id"] for _, _, r in read] == [0, None, 2, 0, 1, 2, 3] and read[1][:2] == (0, len(damaged))
    told = b"sha1:" + warc.digest(b"payload 1").encode()
    for label, kept in ((b"md5:" + hashlib.md5(b"payload 1").hexdigest().encode(), True), (b"md5:" + b"0" * 32, False),
                        (b"blake9:x", True)):
        assert [bool(r) for _, _, r in warc.salvage(plain[1].replace(told, label))] == [kept]
    revisit = zlib.decompress(warc.record(5, "u", b"abc", 7, "2024-01-01T00:00:00Z"), 31)
    assert [r for _, _, r in warc.salvage(revisit.replace(b"Payload-Length: 3", b"Payload-Length: x"))] == [None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archived_pages_equal_a_plain_count(spark, data_dir, folder):
    """Every page's payload size, digest and revisited page, by grouping equal payloads in Python."""
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no folder {root}")
    pages = [(r.page_id, (r.html or "").encode()) for r in read_columns(spark, root, "pages", ["page_id", "html"]).collect()]
    latest = {}
    for i, payload in pages:
        latest[payload] = max(latest.get(payload, i), i)
    want = [(i, len(p), warc.digest(p), *(("revisit", latest[p]) if i < latest[p] else ("response", None))) for i, p in pages]
    assert sorted(map(tuple, warc.page_archives(spark, root).collect()), key=str) == sorted(want, key=str)


def test_languages(spark, empty):
    rng = np.random.default_rng(3)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"]}  # two made-up languages
    rows = [(i, " ".join("".join(rng.choice(syllables[k], 3)) for _ in range(20)), k)
            for i, k in enumerate(["aa", "bb"] * 100)] + [(900, None, "aa"), (901, "12 !", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict_languages(df, F.col("doc_id") % 3 != 1).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows[:200]) and found[900].lang_pred == found[901].lang_pred == "und"
    assert language_id.predict_languages(empty, F.lit(True)).count() == 0


def test_language_model(spark, docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(True), path).collect()}
    words = [w for r in docs.collect() for w in [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), 0]]
    counts = Counter(words)
    want = sum(np.log10((counts[w] + 1) / (len(words) + len(counts) + 1)) for w in [*PROSE.split(), 0])
    assert found[3].base_score == pytest.approx(want) and found[3].train_tokens == len(words)
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in found.values())
    assert language_model.score_texts(empty, F.lit(True), path).count() == 0
    model = language_model.Attention()
    inputs = np.random.default_rng(2).integers(0, 9, (3, 64))
    known = np.ones((3, 64), bool)
    changed = inputs.copy()
    changed[:, 50:] = 1  # later inputs must not move earlier scores
    before, after = (model.forward(x, known)[0][:, :18] for x in (inputs, changed))
    assert np.allclose(before, after, atol=1e-5)


def test_language_model_probabilities_and_gradients():
    rng = np.random.default_rng(4)
    model = language_model.Attention()
    for k, v in model.p.items():
        model.p[k] = rng.normal(0, 0.4, v.shape).astype(np.float32)
    inputs, targets = (rng.integers(0, language_model.CLASSES + 1, (4, n)) for n in (64, 32))
    known, weight = np.ones((4, 64), bool), np.ones((4, 32), np.float32)
    known[0, :32] = False
    every = sum(np.exp(model.log_likelihood(inputs, known, np.full_like(targets, c))) for c in range(language_model.CLASSES + 1))
    assert np.allclose(every, 1, atol=1e-4)
    for k, g in model.gradients(inputs, known, targets, weight).items():
        own, size = model.p[k], np.sqrt((g.astype(float) ** 2).sum())
        loss = []
        for step in (0.02, -0.02):
            model.p[k] = (own + step * g / size).astype(np.float32)
            loss.append(-model.log_likelihood(inputs, known, targets).mean(dtype=float))
        model.p[k] = own
        assert (loss[0] - loss[1]) / 0.04 == pytest.approx(size, rel=0.03), k


def test_language_model_learns_from_every_text(spark):
    path = tokenizer_file("word_bpe_49k.json")
    end = len(encoder(path).byte_lengths)
    rows = spark.range(4000).selectExpr("concat('bird ', id % 7, ' sings') AS text")
    encoded = language_model.encode_texts(rows, path, end).cache()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in encoded.collect()])
    counts = np.bincount(ids, minlength=end + 1)[:-1]
    company = language_model.count_company(encoded, language_model.frequent_subwords(counts))
    assert company[:-1].sum() == 4 * counts.sum()
    assert language_model.fit_scorer(encoded, counts).fitted == len(ids)
