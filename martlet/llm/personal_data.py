"""Finding personal data, and the terms that give it away.

Mail addresses, IP addresses, card and phone numbers are found by pattern and
check.  Their values are the protected entities.  Every other term of a text that
names an entity is then weighed over the whole corpus: the share of the entity's
information that the term reveals is their pointwise mutual information over the
entity's own information content.

Two estimates decide.  In the texts that name the entity, a term goes if the smoothed
estimate is above the disclosure threshold.  In all other texts it goes only if
a lower confidence bound is: one shared text says nothing about those, however rare
the term, because by chance every rare term stands beside something.

Everything here is DataFrame operations; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.store import id_and_text, read_columns, write_and_reread

# Possessive quantifiers keep Java from recursing in long runs.  A match may start
# inside a run only where the last one ended (\G), which keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a pattern's match cannot do without; texts that lack it are not searched.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
TERM = r"[\p{L}\p{N}][\p{L}\p{N}'-]*+"
#: Texts without any tie to an entity that are added to those of each term, so that one shared text proves less than many.
PRIOR_TEXTS = 1.0
#: Share of an entity's information content that a term may reveal.
MOST_DISCLOSED = 0.8
#: Texts that must name a term and an entity together before the term counts in other texts.
LEAST_TOGETHER = 2
#: Standard errors between the estimate and its lower bound.
ERRORS = 3.0

#: Terms, or keys of texts, up to which a list of them goes to every task; a term has up to 200 letters then.
BROADCAST_ROWS = 1_000_000
LONGEST_TERM = 200
#: Numbers that are added up one by one before their sum is used.
BLOCK = 64

SPAN = "array<struct<kind: string, start: int, end: int, value: string>>"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, although ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _running_sums(numbers: Column) -> Column:
    """Sum of the numbers up to each place; sums of whole blocks keep this from adding all anew for each."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    blocks = lambda x: F.sequence(F.lit(0), (F.size(x) / BLOCK).cast("int"))

    def sums(x: Column) -> Column:
        of_blocks = F.transform(blocks(x), lambda b: total(F.slice(x, b * BLOCK + 1, F.lit(BLOCK))))
        before = _let(of_blocks, lambda own: F.transform(own, lambda _, b: total(F.slice(own, F.lit(1), b))))
        return _let(before, lambda start: F.transform(x, lambda _, i: F.get(start, (i / BLOCK).cast("int")) + total(
            F.slice(x, i - i % BLOCK + 1, i % BLOCK + 1))))

    return _let(numbers, sums)


def _located(text: Column, pattern: Column | str, matches: Column, kind: str) -> Column:
    """Spans of all matches, from the lengths of the pieces between them; positions are code points."""
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches,
                       lambda piece, match: F.length(piece) + F.length(match))
    spans = _let(_running_sums(steps), lambda ends: F.transform(matches, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"),
        m.alias("value"))))
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number of 19 digits at most passes the check of card numbers."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    n = F.length(_digits(value))
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)  # mail addresses and terms have no check


def _matches(kind: str) -> Column:
    found = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
    if NEEDED[kind]:
        found = F.when(F.contains("text", F.lit(NEEDED[kind])), found)
    return F.coalesce(found, F.array().cast("array<string>"))


def entity_values() -> Column:
    """The different personal data in a column ``text``."""
    return F.array_distinct(F.concat(*[F.filter(_matches(kind), lambda v: _holds(kind, v)) for kind in PATTERNS]))


def entity_spans(df: DataFrame) -> DataFrame:
    """``df`` with a column ``spans``: the personal data in ``text`` by kind, then place."""
    df = df.withColumns({f"_{kind}": _matches(kind) for kind in PATTERNS})
    spans = [F.filter(_located(F.col("text"), pattern, F.col(f"_{kind}"), kind), lambda s: _holds(kind, s["value"]))
             for kind, pattern in PATTERNS.items()]
    return df.withColumn("spans", F.concat(*spans)).drop(*[f"_{kind}" for kind in PATTERNS])


def _text_key(text: Column) -> Column:
    """Tells texts apart by 96 bits of hashes, so that copies share what is found."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def _relabelled(text: Column, pattern: Column | str, label: str, kind: str = "term") -> Column:
    """``text`` with ``label`` in place of each match that passes the check of its kind."""
    def joined(matches: Column) -> Column:
        new = F.transform(matches, lambda m: F.when(_holds(kind, m), F.lit(label)).otherwise(m))
        return F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda piece, m: F.concat(
            piece, F.coalesce(m, F.lit("")))), "")

    found = F.regexp_extract_all(text, pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0))
    return F.when(F.regexp_like(text, pattern if isinstance(pattern, Column) else F.lit(pattern)),
                  _let(found, joined)).otherwise(text)


def without_entities(df: DataFrame, label) -> DataFrame:
    """``df`` with ``label`` of its kind in place of all personal data in ``text``, one kind after the other."""
    for kind, pattern in PATTERNS.items():
        df = df.withColumn("text", _relabelled(F.col("text"), pattern, label(kind), kind))
    return df


def revealing_terms(texts: DataFrame, prior: float = PRIOR_TEXTS, most_disclosed: float = MOST_DISCLOSED) -> DataFrame:
    """(key, term): the texts of ``texts`` (column text) with terms that disclose a protected entity."""
    terms_of = lambda text: F.filter(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))),
                                     lambda term: F.length(term) <= LONGEST_TERM)
    # copies count once everywhere, or a text copied often would hide what it reveals
    keys = texts.select(_text_key(F.col("text")).alias("key"), F.monotonically_increasing_id().alias("row"), "text")
    keys = write_and_reread(keys, "keyed-texts")
    first = write_and_reread(keys.groupBy("key").agg(F.min("row").alias("row")), "distinct-texts")
    n_texts = F.lit(float(first.count()))
    copies = keys.select("row").join(first.select("row"), "row", "left_anti")
    copies = write_and_reread(copies, "copied-texts")
    texts = keys.join(F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies, "row", "left_anti")

    found = texts.withColumn("entities", entity_values()).filter(F.size("entities") > 0).select("key", "entities", "text")
    found = write_and_reread(without_entities(found, lambda kind: " ").select(
        "key", "entities", terms_of(F.col("text")).alias("terms")), "entities")

    # entities named in the same texts share the weights of all terms, so one stands for them all
    named = found.select("key", F.explode("entities").alias("entity"))
    alike = named.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.bit_xor("key.a").alias("a"),
                                        F.bit_xor(F.xxhash64("key.b", "key.a")).alias("b"))
    named = named.join(alike, "entity").select("key", "n_entity", "a", "b").distinct()

    rate = F.col("n_entity") / n_texts
    discloses = lambda chance: (rate < 1) & (F.log2(chance / rate) > -most_disclosed * F.log2(rate))
    smoothed = lambda n_both: (F.col(n_both) + prior * rate) / (F.col("n_term") + prior)
    share, slack = F.col("n_both") / F.col("n_term"), ERRORS ** 2 / F.col("n_term")
    lower = (share + slack / 2 - F.sqrt(slack * (share * (1 - share) + slack / 4))) / (1 + slack)  # Wilson's bound

    with_term = texts.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_term"))
    near = found.select("key", F.explode("terms").alias("term")).join(with_term, "term")
    # a term is with an entity in no more texts than name the entity, so this first cut loses none
    near = write_and_reread(near.join(named, "key").filter(discloses(smoothed("n_entity"))), "terms-near-entities")
    weighed = near.groupBy("n_entity", "a", "b", "term", "n_term").agg(F.count(F.lit(1)).alias("n_both"))
    weighed = write_and_reread(weighed.filter(discloses(smoothed("n_both"))), "weighed-terms")
    beside = near.join(weighed, ["n_entity", "a", "b", "term", "n_term"], "left_semi").select("key", "term")

    elsewhere = write_and_reread(weighed.filter(
        (F.col("n_both") >= LEAST_TOGETHER) & (F.col("n_term") > F.col("n_both")) & discloses(lower)).select(
        "term").distinct(), "revealing-words")
    if elsewhere.count() <= BROADCAST_ROWS:
        elsewhere = F.broadcast(elsewhere)
    others = texts.select("key", F.explode(terms_of(F.col("text"))).alias("term")).join(elsewhere, "term", "left_semi")
    return beside.union(others.select("key", "term")).distinct()


def with_terms(df: DataFrame) -> DataFrame:
    """``df`` with a column ``terms``: a pattern of the terms in its column text that disclose an entity, or null."""
    terms = revealing_terms(df.select("text").filter(F.col("text").isNotNull()))
    any_term = F.array_join(F.sort_array(F.collect_list(F.concat(F.lit(r"\Q"), "term", F.lit(r"\E")))), "|")
    own = r"(?!(?-i:(?<=\[)(?:" + "|".join(kind.upper() for kind in PATTERNS) + r")\]))"
    terms = write_and_reread(terms.groupBy("key").agg(F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}'-])" + own + "(?:"), any_term, F.lit(r")(?![\p{L}\p{N}'-])")).alias("terms")), "revealing-terms")
    df = df.withColumn("key", _text_key(F.col("text")))
    if terms.count() > BROADCAST_ROWS:
        return df.join(terms, "key", "left").drop("key")
    # only texts with such terms are shuffled to them
    keys = F.broadcast(terms.select("key"))
    return df.join(keys, "key", "left_semi").join(terms.hint("shuffle_hash"), "key").unionByName(
        df.join(keys, "key", "left_anti").withColumn("terms", F.lit(None).cast("string"))).drop("key")


def with_spans(df: DataFrame) -> DataFrame:
    """``df`` with a column ``spans``: all personal data in its column text, by kind, then place.

    Spans of different kinds may overlap; those of kind ``term`` come last.
    """
    found = with_terms(df).withColumn("_terms", F.regexp_extract_all("text", "terms", F.lit(0)))
    more = F.when(F.col("terms").isNotNull(), _located(F.col("text"), F.col("terms"), F.col("_terms"), "term"))
    return entity_spans(found).withColumn("spans", F.concat("spans", F.coalesce(more, F.array().cast(SPAN)))).drop(
        "terms", "_terms")


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row of ``df``; a null text counts as empty."""
    return with_spans(id_and_text(df, id_col, text_col).fillna("", "text")).select("doc_id", "spans")


def redact(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with all personal data replaced by its kind, such as [EMAIL]; other columns stay.

    Null texts stay null, and repeated rows stay repeated.
    """
    docs = with_terms(df.select(F.struct(*df.columns).alias("own"), F.col(text_col).alias("text")))
    clean = without_entities(docs, lambda kind: f"[{kind.upper()}]")
    clean = clean.withColumn("text", F.when(F.col("terms").isNotNull(), _relabelled(
        F.col("text"), F.col("terms"), "[TERM]")).otherwise(F.col("text")))
    return clean.select(*[F.col("text").alias(c) if c == text_col else F.col("own")[c].alias(c) for c in df.columns])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in all documents."""
    found = find_personal_data(read_columns(spark, root, "documents", ["doc_id", "text"]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[number(kind) for kind in PATTERNS],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
