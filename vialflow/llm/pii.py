"""Personal data in whole texts: e-mail and IP addresses, cards and phones.

High-recall patterns propose spans, which may overlap. Spans of the strict
patterns that pass their check (octets, Luhn digit, number of digits) always
count. Spans in looser formats are judged by gradient-boosted trees on their
format, what the checks say of it, and the words before them. The trees learn from all
matches of the strict patterns, which the checks split into true and false ones. Those of
a quarter of the documents are kept out of the fit, and all of them calibrate a threshold.

Positions count characters from 0, and the end is exclusive.

Defined results for odd input: NULL or empty texts have no spans; rows that
repeat an id share the spans that the trees add; without true and false matches
to learn from, nothing is added; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialflow.llm.components import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the look-behind keep long runs of one character
# class linear and without recursion; \G lets a match begin where one ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Formats that people use to write the same data less strictly.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
          r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[._/][0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])(?:\([0-9]{2,4}\) ?|00[0-9]{1,3}[ .-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
NEEDED = {"email": r"@|[\[(](?:at|AT)[\])]", "ip": "[0-9:]", "card": "[0-9]", "phone": "[0-9]"}
CONTEXT_CHARS = 24
CONTEXT_WORDS = {"email": "(?i)mail|contact|write", "ip": "(?i)ip|address|host|server",
                 "card": "(?i)card|visa|pay|credit", "phone": "(?i)phone|tel|call|mobile|fax"}
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
BLOCK = 256
FEATURES = ("kind", "check", "length", "digits", "digit_share", "groups", "longest_group", "shortest_group",
            "letters", "context")
MIN_PRECISION = 0.95
SPAN = "struct<start:int,kind:int,end:int,found:string,before:string,strict:boolean>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """For each entry of an array the sum of those before it.

    Adding to an array copies it, so blocks are summed up first and totals then run
    within each block. That stays fast for a hundred thousand entries.
    """
    def totals(part: Column, start: Column) -> Column:
        nothing = F.struct(start.alias("at"), F.array().cast("array<int>").alias("totals"))
        return F.aggregate(part, nothing, lambda done, n: F.struct(
            (done["at"] + n).alias("at"), F.concat(done["totals"], F.array(done["at"])).alias("totals")),
            lambda done: done["totals"])

    def block(number: Column) -> Column:
        return F.slice(numbers, number * BLOCK + 1, BLOCK)

    blocks = F.sequence(F.lit(0), F.greatest(F.ceil(F.size(numbers) / BLOCK).cast("int") - 1, F.lit(0)))
    sums = F.transform(blocks, lambda k: F.aggregate(block(k), F.lit(0), lambda total, n: total + n))
    return let(totals(sums, F.lit(0)), lambda starts: F.flatten(
        F.transform(blocks, lambda k: totals(block(k), F.get(starts, k)))))


def matches(text: Column, kind: int, pattern: str, strict: bool) -> Column:
    """All matches of ``pattern`` as an array of spans. The texts between the
    matches give their positions."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def spans(parts: Column) -> Column:
        whole = F.slice(parts, 1, F.size(parts) - 1)        # the last gap has no match behind it
        lengths = F.transform(whole, lambda part: F.char_length(part["gap"]) + F.char_length(part["found"]))

        def span(part: Column, before: Column) -> Column:
            start = before + F.char_length(part["gap"])
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"),
                            (start + F.char_length(part["found"])).alias("end"), part["found"].alias("found"),
                            F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.lit(strict).alias("strict"))

        return let(let(lengths, running_totals), lambda before: F.transform(whole, lambda part, k: span(part, F.get(before, k))))

    return F.when(text.rlike(NEEDED[KINDS[kind]]), let(pieces, spans)).otherwise(F.array()).cast(f"array<{SPAN}>")


def passes_check(span: Column) -> Column:
    """Whether a strict match is what its format says."""
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    size = F.char_length(digits)
    return (F.when(span["kind"] == 0, True)
            .when(span["kind"] == 1, span["found"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
            .when(span["kind"] == 2, size.between(12, 19) & F.call_function("luhn_check", digits))
            .otherwise(size.between(9, 15)))


def looks_right(span: Column) -> Column:
    """What the strict checks test, for any format: the digits of a card, octets or the
    groups of an address, and a phone's number of digits. Phones without a plus sign
    look like other numbers, so they need a code in brackets, zeros in front, or a
    telling word before them."""
    found, digits = span["found"], F.regexp_replace(span["found"], "[^0-9]", "")
    groups = F.size(F.regexp_extract_all(found, F.lit("[0-9A-Fa-f]+"), F.lit(0)))
    phone = F.char_length(digits).between(9, 15) & (
        found.rlike(r"^(?:\(|00)") | span["before"].rlike(CONTEXT_WORDS["phone"]))
    loose = (F.when(span["kind"] == 0, found.rlike("[A-Za-z]{2,}$"))
             .when(span["kind"] == 1, (groups == 8) | (found.contains("::") & groups.between(2, 7) & found.rlike("[0-9]")))
             .when(span["kind"] == 2, F.call_function("luhn_check", digits))
             .otherwise(phone))
    return F.when(span["strict"], passes_check(span)).otherwise(loose)


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context features of the spans in column ``span``, one column each."""
    found = F.col("span.found")
    digits = F.char_length(F.regexp_replace(found, "[^0-9]", ""))
    groups = F.transform(F.regexp_extract_all(found, F.lit("[0-9A-Za-z]+"), F.lit(0)), F.char_length)
    context = F.lit(False)
    for number, kind in enumerate(KINDS):
        context = context | ((F.col("span.kind") == number) & F.col("span.before").rlike(CONTEXT_WORDS[kind]))
    values = {"kind": F.col("span.kind"), "check": looks_right(F.col("span")).cast("int"), "length": F.char_length(found), "digits": digits,
              "digit_share": digits / F.char_length(found), "groups": F.size(groups),
              "longest_group": F.array_max(groups), "shortest_group": F.array_min(groups),
              "letters": F.char_length(F.regexp_replace(found, "[^A-Za-z]", "")), "context": context.cast("int")}
    return spans.withColumns(values)


def known_matches(spans: DataFrame) -> DataFrame:
    """The strict matches of ``spans`` counted in ``matches``: a row for each combination
    of features, ``label`` (1 if the check is passed) and ``held_out``, which is true for
    the matches of a quarter of the documents. Formats repeat, so this table stays small
    and every match takes part in the fit with its weight."""
    return (with_features(spans.where("span.strict"))
            .groupBy(*FEATURES, F.col("valid").cast("double").alias("label"),
                     (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held_out"))
            .agg(F.count("*").cast("double").alias("matches")))


def accepted(spans: DataFrame) -> DataFrame:
    """The loose spans whose probability reaches the calibrated threshold, with
    that ``score``. ``spans`` has ``doc_id``, ``span`` and ``valid``."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    loose = assembler.transform(with_features(spans.where("not span.strict")))
    # Sorted, so that sums in the fit run in the same order every time.
    known = assembler.transform(stored(spans.sparkSession, known_matches(spans).orderBy(*FEATURES, "label", "held_out"),
                                       "pii-matches"))
    labels = known.where("not held_out").agg(F.min("label"), F.max("label")).first()
    if labels[0] == labels[1]:
        return loose.select("doc_id", "span", F.lit(1.0).alias("score")).limit(0)
    model = GBTClassifier(labelCol="label", weightCol="matches", maxIter=15, maxDepth=4, seed=1).fit(known.where("not held_out"))
    score = F.round(vector_to_array("probability")[1], 2)
    # At most 101 different scores: precision of everything from each score up.
    counts = sorted(model.transform(known.where("held_out")).groupBy(score.alias("score"))
                    .agg(F.sum(F.col("label") * F.col("matches")), F.sum("matches")).collect(), reverse=True)
    threshold, true, total = 2.0, 0.0, 0
    for at, hits, rows in counts:
        true, total = true + hits, total + rows
        if true / total >= MIN_PRECISION:
            threshold = at
    return model.transform(loose).select("doc_id", "span", score.alias("score")).where(F.col("score") >= threshold)


def find_pii(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strict_spans`` and ``spans`` (with those that the trees
    add) of every row of ``docs``: arrays of structs sorted by start and kind,
    with ``start``, ``kind`` (its place in ``KINDS``), ``end`` and ``found``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    proposed = [matches(text, number, patterns[kind], strict) for patterns, strict in ((STRICT, True), (LOOSE, False))
                for number, kind in enumerate(KINDS)]
    rows = stored(spark, docs.select("doc_id", F.col("text").cast("string").alias("text"))
                  .select("doc_id", F.concat(*proposed).alias("spans")), "pii-spans")
    # Only texts with a loose span are looked at span by span.
    base = F.filter("spans", lambda s: s["strict"] & passes_check(s))
    strict = rows.select("doc_id", F.explode(F.filter("spans", lambda s: s["strict"])).alias("span"))
    open_rows = rows.where(F.exists("spans", lambda s: ~s["strict"])).select(
        "doc_id", F.explode(F.filter("spans", lambda s: ~s["strict"] | passes_check(s))).alias("span"))
    spans = strict.union(free_spans(open_rows)).withColumn("valid", passes_check(F.col("span")))
    added = (leftmost(accepted(spans)).groupBy("doc_id").agg(F.collect_set("span").alias("added"))
             .withColumnRenamed("doc_id", "added_id"))
    none = F.array().cast(f"array<{SPAN}>")
    return (rows.withColumn("base", base).join(added, F.col("doc_id").eqNullSafe(F.col("added_id")), "left")
            .select("doc_id", F.array_sort("base").alias("strict_spans"),
                    F.array_sort(F.concat("base", F.coalesce("added", none))).alias("spans")))


def free_spans(spans: DataFrame) -> DataFrame:
    """The loose ones of ``spans`` that don't touch a strict one. Sorted by their starts,
    a span touches one before it if that reaches over its start, and one behind it if
    that begins before its end."""
    start, end, strict = F.col("span.start"), F.col("span.end"), F.col("span.strict")
    forward = Window.partitionBy("doc_id").orderBy(start, F.desc(strict)).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("doc_id").orderBy(F.desc(start), F.desc(strict)).rowsBetween(Window.unboundedPreceding, 0)
    return (spans.withColumn("reached", F.max(F.when(strict, end)).over(forward))
            .withColumn("next", F.min(F.when(strict, start)).over(backward))
            .where(~strict & (F.coalesce("reached", F.lit(0)) <= start) & (F.coalesce("next", end) >= end))
            .select("doc_id", "span"))


def leftmost(spans: DataFrame) -> DataFrame:
    """``spans`` without those that begin inside an earlier one."""
    order = (Window.partitionBy("doc_id").orderBy("span.start", F.desc("span.end"), "span.kind")
             .rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("reached", F.max("span.end").over(order))
            .where(F.coalesce("reached", F.lit(0)) <= F.col("span.start")).select("doc_id", "span"))
