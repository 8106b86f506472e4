"""Removal of documents that contain benchmark passages.

A spaced seed is a fixed mask that looks at some words of a short span and
ignores the others. Text and benchmark share a seed's hash wherever they agree
on the words it looks at, even when words between them were replaced. Each hit
fixes how the passage would lie in the document. Around it, a stretch of the
passage is looked for of which at least 80% of the words stand in the document.

A stretch of 13 words is enough, whatever share of the item it is, so excerpts
are found as well. A word also counts if it stands one place beside its own, as
it does behind an inserted or a missing word. Items are compared in overlapping
passages of 50 words. That misses nothing: a longer stretch always holds one of
13 to 25 words with as large a share, and every such stretch lies in a passage.

Items with fewer than 13 words are looked for as a whole, and those with fewer words
than the shortest mask have to stand in the document word by word.

Defined results for odd input: NULL or empty texts contain nothing; items of one or two
words can't be told from chance and match nothing; repeated rows or items give the same
finding once; ``find_leaks`` leaves out rows with a NULL id, which can't be named, and
``drop_contaminated`` judges every row by its text; empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialflow.llm.components import stored, text_digest
from vialflow.llm.words import hash_at, small_enough_to_broadcast, with_positions, words_of

# Words that each seed looks at (1) and ignores (0). Together they hit every
# stretch of 13, 14, 15 or 25 words with a fifth of them replaced, wherever these
# are, and 99.8% of those of 20 words.
MASKS = ("11101011", "11001000111", "11010010011")
PASSAGE_WORDS = 50
MIN_WORDS = 13
SHORTEST_ITEM = 3
MIN_SHARE = 0.8


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``passage`` and ``passage_id``: the words of each item, in
    overlapping runs of at most 50, and their hash."""
    step = PASSAGE_WORDS // 2
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - PASSAGE_WORDS + step - 1, F.lit(0)), F.lit(step))
    # The last run ends with the item, so that it's as long as the others.
    first = F.least("from", F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(0)))
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words"))
            .withColumn("from", F.explode(starts))
            .select("item_id", F.slice("words", first + 1, PASSAGE_WORDS).alias("passage")).distinct()
            .withColumn("passage_id", F.xxhash64("passage")))


def with_seeds(df: DataFrame, words: str) -> DataFrame:
    """``df`` with one row for each position and mask: ``at`` and ``seed``."""
    seeds = []
    for number, mask in enumerate(MASKS):
        looked_at = [k for k, c in enumerate(mask) if c == "1"]
        fits = F.col("at") + len(mask) <= F.size(words)
        seeds.append(F.when(fits, hash_at(words, looked_at, number)))
    return (with_positions(df, words, min(map(len, MASKS)))
            .withColumn("seed", F.explode(F.array(*seeds))).where("seed is not null"))


def best_stretch(same: Column, min_share: float) -> Column:
    """``surplus``, ``before`` and ``words`` of the best stretch of ``same`` (an
    array of booleans) with at least ``MIN_WORDS`` entries, or with all of them.

    The surplus is what the true entries exceed the wanted share by, in
    hundredths of an entry; it's negative if no stretch has that share.
    ``before`` is minus the number of entries in front of the stretch.
    """
    wanted = round(100 * min_share)
    least_words = F.least(F.size(same), F.lit(MIN_WORDS))

    def worth(k: Column) -> Column:
        return F.when(F.get(same, k), 100 - wanted).when(k >= 0, -wanted).otherwise(0)

    def step(done: Column, k: Column) -> Column:
        """``total`` counts up to entry k, ``behind`` up to where the shortest
        stretch that ends there begins, and ``low`` is the least of those."""
        total, behind = done["total"] + worth(k), done["behind"] + worth(k - least_words)
        start = k - least_words + 1
        low = F.when(start < 0, done["low"]).otherwise(F.least(
            done["low"], F.struct(behind.alias("sum"), start.alias("start"))))
        return F.struct(total.alias("total"), behind.alias("behind"), low.alias("low"), F.greatest(
            done["best"], F.when(start >= 0, F.struct(
                (total - low["sum"]).alias("surplus"), (-low["start"]).alias("before"),
                (k + 1 - low["start"]).alias("words")))).alias("best"))

    nothing = F.struct(F.lit(0).alias("total"), F.lit(0).alias("behind"),
                       F.struct(F.lit(2**30).alias("sum"), F.lit(0).alias("start")).alias("low"),
                       F.lit(None).cast("struct<surplus:int,before:int,words:int>").alias("best"))
    return F.aggregate(F.sequence(F.lit(0), F.size(same) - 1), nothing, step, lambda done: done["best"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id``, ``item_id``, ``share``, ``first_word`` and ``n_words`` of the
    best stretch of each item in each document: ``n_words`` words from
    ``first_word`` on, of which at least ``min_share`` are the item's."""
    passages = benchmark_passages(benchmark)
    seeds = (with_seeds(passages, "passage")
             .select("seed", "passage_id", F.col("at").alias("passage_at")).distinct())
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words")).where("doc_id is not null")
    # Only numbers meet in this join. Words are fetched for the places it leaves.
    hits = stored(docs.sparkSession, with_seeds(texts, "words").select("doc_id", "seed", "at")
                  .join(small_enough_to_broadcast(seeds), "seed")
                  .select("doc_id", "passage_id", (F.col("at") - F.col("passage_at")).alias("place")).distinct(),
                  "benchmark-hits")
    hit_texts = texts.join(small_enough_to_broadcast(hits.select("doc_id").distinct()), "doc_id", "left_semi")
    # The passage's place and one word on either side; NULL outside the document.
    around = F.sequence(F.col("place") - 1, F.col("place") + F.size("passage"))
    places = (hits.join(small_enough_to_broadcast(passages), "passage_id").join(hit_texts, "doc_id")
              .select("doc_id", "item_id", "passage", "place",
                      F.transform(around, lambda k: F.get("words", k)).alias("found")))
    leaks = best_of_places(places, min_share)
    short = find_short_items(texts, benchmark)
    return leaks if short is None else leaks.union(short)


def find_short_items(texts: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Findings of items that are shorter than the shortest mask, where exactly these
    words stand; None if there are no such items."""
    size = F.size("item_words")
    items = (benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
             .where(size.between(SHORTEST_ITEM, min(map(len, MASKS)) - 1)).distinct())
    sizes = sorted(row[0] for row in items.select(size).distinct().collect())       # five at most
    if not sizes:
        return None

    def mark(words: str, n: int) -> Column:
        return F.when(F.col("at") + n <= F.size(words), hash_at(words, list(range(n)), n))

    known = items.withColumn("at", F.lit(0)).select(
        "item_id", "item_words", F.coalesce(*[F.when(size == n, mark("item_words", n)) for n in sizes]).alias("mark"))
    return (with_positions(texts, "words", sizes[0]).withColumn("mark", F.explode(F.array(*[mark("words", n) for n in sizes])))
            .join(small_enough_to_broadcast(known), "mark")
            .where(F.slice("words", F.col("at") + 1, size) == F.col("item_words"))
            .groupBy("doc_id", "item_id").agg(F.min("at").alias("first_word"), F.first(size).alias("n_words"))
            .select("doc_id", "item_id", F.lit(1.0).alias("share"), "first_word", "n_words"))


def best_of_places(places: DataFrame, min_share: float) -> DataFrame:
    """The findings among ``places``, which have the words of a ``passage`` and
    those ``found`` from one word before its ``place`` to one behind it."""
    same = F.transform("passage", lambda word, k: F.coalesce(
        F.array_contains(F.filter(F.slice("found", k + 1, 3), lambda w: w.isNotNull()), word), F.lit(False)))
    wanted = round(100 * min_share)
    share = (F.col("best.surplus") / F.col("best.words") + wanted) / 100
    return (places.select("doc_id", "item_id", "place", same.alias("same"))
            .select("doc_id", "item_id", "place", best_stretch(F.col("same"), min_share).alias("best"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("best.surplus", (F.col("best.before") - F.col("place")).alias("before"),
                                "best.words")).alias("best"))
            # Before the grouping, this would score every place twice.
            .where("best.surplus >= 0")
            .select("doc_id", "item_id", F.round(share, 4).alias("share"),
                    (-F.col("best.before")).alias("first_word"), F.col("best.words").alias("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark passage; columns unchanged.
    Rows are named by their texts, so ids may be missing or used twice."""
    named = docs.select(text_digest().alias("doc_id"), "text")
    leaking = find_leaks(named, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return (docs.withColumn("_digest", text_digest()).join(leaking, F.col("_digest") == F.col("_leaking"), "left_anti")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
