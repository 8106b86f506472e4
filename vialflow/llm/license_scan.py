"""Search for licence notices in whole texts.

Texts are compared as sets of five-word shingles. Around every shingle that
any notice contains, overlapping windows a little longer than that notice are
taken from the text. MinHash signatures of window and notice are cut into bands,
and a window retrieves the notices with which it shares a band. A window that
holds 80% of a notice's shingles has a similarity of 0.5 or more with it, and
then shares one of the 24 bands of two values with a probability over 99.9%.
What is retrieved is verified on the exact shingles. Those that hold a number have to
be there all, so versions aren't mixed up.

Notices resemble each other, and a longer one may contain a shorter one. So notices
compete for the words of a text: each word goes to the notice that fits most words
around it, and only notices that win most of their own words are reported.

A notice with fewer than five words is one shingle of all its words, so it's
found where exactly these words stand.

Defined results for odd input: NULL or empty texts hold no notice; notices
without words are never found; repeated rows of a text give one finding; texts that
share an id count as one document; an empty table gives an empty result.
"""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.words import hash_at, small_enough_to_broadcast, with_positions, words_of

NOTICES = Path(__file__).with_name("license_notices.csv")
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS, ROWS = 24, 2


def known_notices(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of common notices."""
    with NOTICES.open(encoding="utf-8", newline="") as file:
        rows = [(row["license_id"], row["text"]) for row in csv.DictReader(file)]
    return spark.createDataFrame(rows, "license_id string, text string")


def shingles(words: Column) -> Column:
    """The different five-word shingles of an array of words."""
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
    return F.array_distinct(F.transform(starts, lambda k: F.concat_ws(" ", F.slice(words, k, SHINGLE_WORDS))))


def band_hashes(found: Column) -> Column:
    """One hash for each band of the MinHash signature of a shingle array."""
    def minimum(family: Column) -> Column:
        return F.array_min(F.transform("hashes", lambda h: F.xxhash64(h, family)))

    def band(k: Column) -> Column:
        return F.xxhash64(k, *[minimum(k * ROWS + row) for row in range(ROWS)])

    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)


def with_bands(df: DataFrame) -> DataFrame:
    """``df`` (with ``shingles``) once for each band, in column ``band``."""
    return (df.withColumn("hashes", F.transform("shingles", lambda s: F.xxhash64(s)))
            .withColumn("band", F.explode(band_hashes(F.col("shingles")))).drop("hashes"))


def find_short_notices(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Every place in ``words`` where a notice of fewer than five words stands, as in
    ``fitting_notices``."""
    size = F.size("template_words")
    known = (templates.where(size.between(1, SHINGLE_WORDS - 1))
             .select("license_id", "template_words", F.get("template_words", F.lit(0)).alias("first")))
    return (with_positions(texts, "words", 1).withColumn("first", F.get("words", "at"))
            .join(small_enough_to_broadcast(known), "first")
            .where(F.slice("words", F.col("at") + 1, size) == F.col("template_words"))
            .select("doc_id", "license_id", F.col("at").alias("first_word"), size.alias("fitting_words"),
                    F.lit(1.0).alias("containment"), (F.col("at") + size).alias("end_word")))


def fitting_notices(banded: DataFrame, known: DataFrame, min_containment: float) -> DataFrame:
    """Notices that windows with the same band really contain: ``first_word`` to
    ``end_word`` (exclusive) of the place, its ``fitting_words`` and ``containment``."""
    common = F.array_intersect("shingles", "template")

    def place(shingle: Column) -> Column:
        return F.col("first_word") + F.array_position("shingles", shingle) - 1

    return (banded.join(small_enough_to_broadcast(known), "band").withColumn("common", common)
            .withColumn("containment", F.size("common") / F.size("template"))
            .where((F.col("containment") >= min_containment) & (F.size(F.array_except("numbered", "common")) == 0))
            .select("doc_id", "license_id", place(F.get("common", F.lit(0))).cast("int").alias("first_word"),
                    (F.size("common") + SHINGLE_WORDS - 1).alias("fitting_words"), "containment",
                    (place(F.element_at("common", -1)) + SHINGLE_WORDS).cast("int").alias("end_word")))


def best_fitting(found: DataFrame) -> DataFrame:
    """The notices of ``found`` that win over half of their words against others."""
    claim = F.struct("fitting_words", "containment", "license_id", "first_word", "end_word")
    words = found.distinct().withColumn("word", F.explode(F.sequence("first_word", F.greatest("first_word", F.col("end_word") - 1))))
    won = (words.groupBy("doc_id", "word").agg(F.max(claim).alias("claim"))
           .groupBy("doc_id", "claim").agg(F.count("*").alias("won")))
    return won.where(2 * F.col("won") > F.col("claim.end_word") - F.col("claim.first_word")).select("doc_id", "claim.*")


def find_licenses(spark: SparkSession, docs: DataFrame, notices: DataFrame | None = None,
                  min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id``, ``license_id``, ``containment`` (the largest share of a
    notice's shingles found in one place) and ``first_word`` of that place."""
    notices = known_notices(spark) if notices is None else notices
    all_templates = notices.select("license_id", words_of(F.col("text")).alias("template_words"))
    templates = all_templates.where(F.size("template_words") >= SHINGLE_WORDS)
    five = list(range(SHINGLE_WORDS))
    marks = (with_positions(templates, "template_words", SHINGLE_WORDS)
             .select(hash_at("template_words", five, 0).alias("mark"),
                     F.size("template_words").alias("length")).distinct())
    whole = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    texts = with_positions(whole, "words", SHINGLE_WORDS)
    # Windows start at every quarter of the notice's length and are one and a
    # quarter times as long, so one of them holds the notice whole.
    step = F.greatest(F.floor(F.col("length") / 4), F.lit(1)).cast("int")
    last = F.floor(F.col("at") / step).cast("int")
    first = F.greatest(F.ceil((F.col("at") - F.col("length") + SHINGLE_WORDS) / step).cast("int") - 1, F.lit(0))
    windows = (texts.withColumn("mark", hash_at("words", five, 0))
               .join(small_enough_to_broadcast(marks), "mark")
               .withColumn("number", F.explode(F.sequence(first, last)))
               .withColumn("first_word", F.col("number") * step)
               .select("doc_id", "first_word",
                       F.slice("words", F.col("first_word") + 1, F.col("length") + step).alias("window"))
               .where(F.size("window") >= SHINGLE_WORDS).distinct())
    banded = with_bands(windows.withColumn("shingles", shingles(F.col("window"))).drop("window"))
    known = with_bands(templates.select("license_id", shingles(F.col("template_words")).alias("shingles")))
    known = known.select("band", "license_id", F.col("shingles").alias("template"),
                         F.filter("shingles", lambda s: s.rlike("[0-9]")).alias("numbered"))
    found = fitting_notices(banded, known, min_containment).union(find_short_notices(whole, all_templates))
    return (best_fitting(found).groupBy("doc_id", "license_id")
            .agg(F.max(F.struct("containment", (-F.col("first_word")).alias("before"))).alias("best"))
            .select("doc_id", "license_id", "best.containment", (-F.col("best.before")).alias("first_word")))
