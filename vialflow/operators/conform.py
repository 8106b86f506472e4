"""Conforming operators: lineage and audit columns, first-arrival dedup,
typing and row expectations.

Deduplication keeps the *first arrival* of each key: the copy with the
smallest arrival time, then file name, then the remaining values in column
order (NULL first). It is written as a grouped ``min`` over a struct whose
field order is that ranking, rather than a ``row_number`` window. The
aggregate is partial: each map task keeps one row per key before the
shuffle, so a key that holds a third of the table (or all the NULL keys,
which form one group) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.typing import conform_value
from ..plans.entities import (INGESTED_TS, LANDED_FILE, LANDED_TS, SOURCE_FILE,
                              SOURCE_SYSTEM, VALID_FROM, WARNINGS, EntitySpec,
                              Rule)
from ..session import read_in_small_parts


def align_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` in order; a column missing from ``df`` becomes NULL text."""
    present = set(df.columns)
    return df.select(*[F.col(n) if n in present else F.lit(None).cast("string").alias(n)
                       for n in names])


def lineage_columns(landing: DataFrame, spec: EntitySpec) -> DataFrame:
    """Bronze shape of landing rows: source text plus ingest time and file.

    ``_ingested_ts`` is the arrival time of the row's file and ``_source_file``
    its path below the landing root.
    """
    present = set(landing.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c)
            for c in spec.column_names]
    return landing.select(*cols,
                          F.col(LANDED_TS).alias(INGESTED_TS),
                          F.col(LANDED_FILE).alias(SOURCE_FILE))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order``, then the other columns in
    schema order, NULL first. All NULL keys form one group. Output keeps the
    input's columns and order. Each task sorts what it reads, which is kept small.
    """
    read_in_small_parts(df.sparkSession)
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = order + rest
    packed = F.min(F.struct(*[F.col(c) for c in ranking])).alias("_first")
    grouped = df.groupBy(*keys).agg(packed)
    return grouped.select(*[F.col(k) if k in keys else F.col(f"_first.{k}").alias(k)
                            for k in df.columns])


def conform_types(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Give each source column its declared type; other columns pass through."""
    types = dict(spec.columns)
    return df.select(*[conform_value(c, types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def rule_passes(rule: Rule) -> Column:
    """True only when the rule's predicate is true (NULL is a failure)."""
    return F.coalesce(F.expr(rule.sql), F.lit(False))


def expect_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove rows failing any of ``rules``."""
    for rule in rules:
        df = df.filter(rule_passes(rule))
    return df


def expect_warn(df: DataFrame, rules: Sequence[Rule], column: str = WARNINGS) -> DataFrame:
    """Keep all rows and list the names of failed ``rules`` in ``column``
    (an empty array when every rule passes)."""
    flags = [F.when(~rule_passes(r), F.lit(r.name)) for r in rules]
    failed = F.filter(F.array(*flags), lambda name: name.isNotNull()) if flags \
        else F.array().cast("array<string>")
    return df.withColumn(column, failed)


def audit_columns(df: DataFrame, source_system: str) -> DataFrame:
    """Tag rows with their source system and validity start (= ingest time)."""
    return df.withColumns({SOURCE_SYSTEM: F.lit(source_system),
                           VALID_FROM: F.col(INGESTED_TS)})


def silver_columns(spec: EntitySpec) -> list[str]:
    cols = spec.column_names + [INGESTED_TS, SOURCE_FILE, SOURCE_SYSTEM, VALID_FROM]
    if spec.warn_rules:
        cols.append(WARNINGS)
    return cols


def conform_first_arrivals(first: DataFrame, spec: EntitySpec, counts: Observation | None = None) -> DataFrame:
    """Silver rows from already deduplicated bronze rows: type, apply the
    drop rules, flag the warning rules and add the audit columns. ``counts``
    gets the ``rule_counts`` of all rows while the result is computed."""
    typed = conform_types(first, spec)
    if counts is not None:
        typed = typed.observe(counts, *rule_counts(spec))
    kept = expect_or_drop(typed, spec.drop_rules)
    if spec.warn_rules:
        kept = expect_warn(kept, spec.warn_rules)
    return audit_columns(kept, spec.source_system).select(*silver_columns(spec))


def silver_from_bronze(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """Batch silver: first arrival per key, then typing and rules.

    Dedup precedes the rules, so a failing first copy hides later valid ones;
    this matches what an incremental run sees when files arrive in order.
    """
    first = first_per_key(bronze.select(*spec.column_names, INGESTED_TS, SOURCE_FILE),
                          spec.keys, [INGESTED_TS, SOURCE_FILE])
    return conform_first_arrivals(first, spec)


def rule_counts(spec: EntitySpec) -> list[Column]:
    """Aggregates over deduplicated, typed rows: how many there are (``n``), and how
    many pass each rule of ``spec`` (``p0``, ``p1`` and so on)."""
    return [F.count(F.lit(1)).alias("n"),
            *[F.count_if(rule_passes(r)).alias(f"p{i}") for i, r in enumerate(spec.rules)]]


def expectation_metrics(first_typed: DataFrame, spec: EntitySpec) -> DataFrame:
    """Pass and fail counts of every rule of ``spec``, each evaluated on all
    deduplicated, typed rows before anything is dropped (one aggregate pass).

    Columns: table_name, rule_name, action, passed_rows, failed_rows.
    """
    if not spec.rules:
        raise ValueError(f"{spec.name} has no row rules")
    return metrics_of_counts(first_typed.agg(*rule_counts(spec)), spec)


def metrics_of_counts(counts: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per rule from a row of ``rule_counts`` (see ``expectation_metrics``)."""
    rows = [F.struct(F.lit(spec.name).alias("table_name"), F.lit(r.name).alias("rule_name"),
                     F.lit(r.action).alias("action"),
                     F.col(f"p{i}").alias("passed_rows"),
                     (F.col("n") - F.col(f"p{i}")).alias("failed_rows"))
            for i, r in enumerate(spec.rules)]
    return counts.select(F.inline(F.array(*rows)))
