"""Finding benchmark passages in training documents.

The benchmark's windows of 13 normalised words are hashed into a set that goes
to every task.  One scan of the documents looks up each window of words there;
the few that hit are then compared with the benchmark word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.store import id_and_text, read_columns, write_and_reread

WINDOW_WORDS = 13
#: ASCII digits and lower-case letters, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Hashes up to which the set goes to every task (about 60 MB there); beyond it they are joined by a shuffle.
MOST_IN_SET = 1_000_000


def words_of(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _starts(words: str, length: int | Column) -> Column:
    """1-based places in an array column at which a window of ``length`` words starts; none if it is shorter."""
    last = F.size(words) - length + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _known_starts(words: str, length: int, hashes: list[int]) -> Column:
    return F.filter(_starts(words, length), lambda i: F.xxhash64(F.slice(words, i, length)).isin(hashes))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, length, passage, hash): all windows of every item; a short item is one window itself."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w"))
    items = items.filter(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window)))
    at = items.select("item_id", "length", F.explode(F.transform(
        _starts("w", F.col("length")), lambda i: F.slice("w", i, F.col("length")))).alias("w"))
    return at.select("item_id", "length", F.array_join("w", " ").alias("passage"),
                     F.xxhash64("w").alias("hash")).distinct()


def find_benchmark(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS, most_in_set: int = MOST_IN_SET) -> DataFrame:
    """For every row of ``df``, its words inside benchmark windows and the items they come from.

    ``benchmark`` has columns item_id and text.  A document is contaminated if it
    has hits on a twentieth of its words or more.  Null texts have no words; items
    without an id mark words but are not listed; repeated rows each get their row.
    """
    windows = write_and_reread(benchmark_windows(benchmark, window), "benchmark-windows")
    hashes = windows.select("length", "hash").distinct()
    small = hashes.count() <= most_in_set
    docs = id_and_text(df, id_col, text_col).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("w"))

    def passages(length: int, starts: Column) -> Column:
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.lit(length).alias("length"), F.array_join(F.slice("w", i, length), " ").alias("passage")))

    lengths = [r.length for r in hashes.select("length").distinct().collect()]
    found = F.array().cast("array<struct<at: int, length: int, passage: string>>")
    if small:
        known: dict[int, list[int]] = {}
        for r in hashes.collect():
            known.setdefault(r.length, []).append(r.hash)
        for n in lengths:
            found = F.concat(found, passages(n, _known_starts("w", n, known[n])))
        docs = write_and_reread(docs.select("row", "doc_id", F.size("w").cast("long").alias("n_words"),
                                            found.alias("found")), "benchmark-candidates")
        hits = docs.select("row", F.explode("found").alias("hit")).select("row", "hit.*")
        hits = hits.join(F.broadcast(windows.drop("hash", "length")), "passage")
    else:
        docs = write_and_reread(docs, "document-words")
        for n in lengths:
            found = F.concat(found, passages(n, _starts("w", n)))
        hits = docs.select("row", F.explode(found).alias("hit")).select("row", "hit.*")
        hits = hits.join(windows.drop("hash", "length"), "passage")
        docs = docs.select("row", "doc_id", F.size("w").cast("long").alias("n_words"))

    places = hits.select("row", "at", "length").distinct().select(
        "row", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")).distinct()
    counts = places.groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"), F.sort_array(F.collect_list("at")).alias("hit"))
    items = hits.select("row", "item_id").distinct().groupBy("row").agg(
        F.sort_array(F.collect_list("item_id")).alias("items"))
    all_of = docs.select("row", "doc_id", "n_words").join(counts, "row", "left").join(items, "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return all_of.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("hit", F.array().cast("array<int>")).alias("hit_words"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark hits of all documents, with a digest of the items found."""
    found = find_benchmark(read_columns(spark, root, "documents", ["doc_id", "text"]),
                           read_columns(spark, root, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
