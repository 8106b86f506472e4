"""Star-schema operators: a calendar dimension and slicing a fact by the
attributes of related tables along declared many-to-one relationships.

A slice evaluates additive measure components (counts and sums) on the fact,
pre-aggregated by the foreign keys the path needs, then joins the much
smaller result to the dimensions and re-aggregates by the requested
attributes. Ratios are computed last from the summed components, never by
averaging stored rates. Joins are left outer, so a fact row whose key has no
match lands in the NULL group of that attribute and is never dropped.

Not every measure adds up. ``latest_distinct`` evaluates counts that hold for the
latest date of a selection, and ``year_earlier`` moves any selection back by a year.
``subsets`` evaluates a slice under all combinations of its attributes at once.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key

DEFAULT_CALENDAR_START = dt.date(2023, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2026, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR_START,
             end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Its size depends only on the bounds (1,461 rows for the default four
    years), never on the data, so joining it by broadcast is always safe.
    """
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError("calendar end precedes its start")
    base = spark.range(0, days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date"))
    d = F.col("calendar_date")
    return base.select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def calendar_covering(spark: SparkSession, dated: Sequence[tuple[DataFrame, str]],
                      default_start: dt.date = DEFAULT_CALENDAR_START,
                      default_end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """A calendar of whole years covering every date in the ``(table, date
    column)`` pairs, and at least the default range.

    One aggregate over the date columns finds the earliest and latest date;
    only those two values reach the driver.
    """
    dates = None
    for df, column in dated:
        part = df.select(F.col(column).cast("date").alias("_d"))
        dates = part if dates is None else dates.unionByName(part)
    start, end = default_start, default_end
    if dates is not None:
        low, high = dates.agg(F.min("_d"), F.max("_d")).first()
        if low is not None:
            start = min(start, dt.date(low.year, 1, 1))
            end = max(end, dt.date(high.year, 12, 31))
    return dim_date(spark, start, end)


@dataclass(frozen=True)
class Relationship:
    """``many.fk`` refers to ``one.pk``; filters flow from ``one`` to ``many``."""

    one: str
    pk: str
    many: str
    fk: str
    bounded: bool = False   # True when the "one" side has a data-independent size


@dataclass(frozen=True)
class Additive:
    """An additive measure component: an aggregate whose partial results can
    be summed, such as ``count`` or ``count_if``."""

    name: str
    expr: Callable[[], Column]


def subsets(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` once for every subset of the attributes ``names``: those outside it are
    NULL, and ``grouped_by`` lists those in it, joined by commas. Meant for slices,
    which have few rows however large the fact is."""
    rows = []
    for size in range(len(names) + 1):
        for kept in combinations(names, size):
            values = [(F.col(n) if n in kept else F.lit(None).cast(df.schema[n].dataType)).alias(n) for n in names]
            rows.append(F.struct(F.lit(",".join(kept)).alias("grouped_by"), *values))
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(*rows)))


def latest_distinct(rows: DataFrame, by: Sequence[str], key: str, date: str, flag: str) -> DataFrame:
    """Per group: its latest ``date`` and the number of different ``key`` values with
    a true ``flag`` on that date (``flagged``; 0 for a group without any date).

    Each key is first reduced to its own latest date, then keys with the same one
    are counted, and the count of the latest date is kept. No step gathers a group.
    """
    last = F.max(F.struct(F.col(date).alias("date"), F.coalesce(flag, F.lit(False)).alias("flag"))).alias("last")
    counts = F.count_if(F.col("last.flag") & F.col(key).isNotNull()).alias("n")
    return (rows.groupBy(*by, key).agg(last)
            .groupBy(*by, F.col("last.date").alias("_date")).agg(counts)
            .groupBy(*by).agg(F.max(F.struct("_date", "n")).alias("last"))
            .select(*by, F.col("last._date").alias("latest_date"),
                    F.when(F.col("last._date").isNull(), 0).otherwise(F.col("last.n")).alias("flagged")))


class Star:
    """Tables of a star schema and the relationships between them."""

    def __init__(self, tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]):
        self.tables = dict(tables)
        self.relationships = list(relationships)

    def path(self, fact: str, dimension: str) -> list[Relationship]:
        """Shortest chain of many-to-one hops from ``fact`` to ``dimension``."""
        queue: deque[tuple[str, list[Relationship]]] = deque([(fact, [])])
        seen = {fact}
        while queue:
            table, hops = queue.popleft()
            if table == dimension:
                return hops
            for rel in self.relationships:
                if rel.many == table and rel.one not in seen:
                    seen.add(rel.one)
                    queue.append((rel.one, hops + [rel]))
        raise ValueError(f"no relationship path from {fact} to {dimension}")

    def slice(self, fact: str, by: Sequence[tuple[str, str]],
              components: Sequence[Additive],
              measures: Mapping[str, Callable[[], Column]],
              where: Sequence[tuple[str, str, Callable[[Column], Column]]] = ()) -> DataFrame:
        """Evaluate ``measures`` on ``fact`` grouped by ``(table, column)``
        attributes reached through the relationships.

        ``components`` are computed on the fact grouped by the first-hop keys;
        ``measures`` combine the summed components into the output columns.
        ``where`` holds ``(table, column, predicate)`` filters on attributes of
        related tables; like the grouping they flow from the "one" side to the
        fact, so a filter on a table the fact cannot reach is an error.
        """
        attributes = list(by) + [(t, c) for t, c, _ in where if (t, c) not in by]
        paths = {attr: self.path(fact, attr[0]) for attr in attributes}
        first_keys = sorted({hops[0].fk for hops in paths.values() if hops}
                            | {col for (table, col) in attributes if table == fact})
        partial = self.tables[fact].groupBy(*first_keys).agg(
            *[c.expr().alias(c.name) for c in components])

        # First pass: every distinct chain of hops becomes one join, and each
        # join selects only the columns later hops and attributes need.
        chains: dict[tuple[tuple[str, str, str, str], ...], dict] = {}
        for (table, column), hops in paths.items():
            for depth, rel in enumerate(hops):
                chain = tuple((h.many, h.fk, h.one, h.pk) for h in hops[:depth + 1])
                entry = chains.setdefault(chain, {"rel": rel, "cols": {rel.pk},
                                                  "alias": f"_j{len(chains)}"})
                if depth + 1 < len(hops):
                    entry["cols"].add(hops[depth + 1].fk)
                else:
                    entry["cols"].add(column)

        # Second pass: join the chains in order of depth, parents first.
        current = partial
        for chain in sorted(chains, key=len):
            entry = chains[chain]
            rel, alias = entry["rel"], entry["alias"]
            key_col = rel.fk if len(chain) == 1 else f"{chains[chain[:-1]]['alias']}_{rel.fk}"
            side = self.tables[rel.one].select(
                *[F.col(c).alias(f"{alias}_{c}") for c in sorted(entry["cols"])])
            if rel.bounded:
                # A calendar moved by a year can have a day twice.
                side = F.broadcast(side.distinct())
            current = current.join(side, F.col(key_col) == F.col(f"{alias}_{rel.pk}"), "left")

        out_cols = []
        for index, ((table, column), hops) in enumerate(paths.items()):
            if not hops:
                out_cols.append(F.col(column).alias(f"_a{index}"))
            else:
                chain = tuple((h.many, h.fk, h.one, h.pk) for h in hops)
                out_cols.append(F.col(f"{chains[chain]['alias']}_{column}").alias(f"_a{index}"))

        attrs = current.select(*out_cols, *[F.col(c.name) for c in components])
        index_of = {attr: i for i, attr in enumerate(paths)}
        for table, column, predicate in where:
            attrs = attrs.filter(F.coalesce(predicate(F.col(f"_a{index_of[(table, column)]}")),
                                            F.lit(False)))
        summed = attrs.groupBy(*[f"_a{i}" for i in range(len(by))]).agg(
            *[F.sum(c.name).alias(c.name) for c in components])
        names = [column for (_, column) in by]
        return summed.select(*[F.col(f"_a{i}").alias(n) for i, n in enumerate(names)],
                             *[expr().alias(name) for name, expr in measures.items()])

    def latest_distinct(self, fact: str, by: Sequence[tuple[str, str]], key: str, date: str, flag: str,
                        where: Sequence[tuple[str, str, Callable[[Column], Column]]] = (),
                        every_subset: bool = False) -> DataFrame:
        """``latest_distinct`` of the fact's rows under a grouping and filters of
        related tables; with ``every_subset``, under all subsets of the grouping."""
        rows = self.slice(fact, [*by, (fact, key), (fact, date)],
                          [Additive("_flagged", lambda: F.count_if(F.col(flag)))],
                          {"_flag": lambda: F.col("_flagged") > 0}, where)
        names = [column for _, column in by]
        if every_subset:
            rows, names = subsets(rows, names), ["grouped_by", *names]
        return latest_distinct(rows, names, key, date, "_flag")

    def year_earlier(self, calendar: str = "dim_date", date: str = "calendar_date") -> Star:
        """The same star, in which every selection of dates stands for the dates a
        year before, as far as the calendar holds them.

        The last day of a month stands for the rest of that month a year before, so
        February always covers a leap day.
        """
        days = self.tables[calendar]
        before = F.add_months(date, -12)
        whole_month = F.when(F.col(date) == F.last_day(date), F.last_day(before)).otherwise(before)
        moved = (days.withColumn("_before", F.explode(F.sequence(before, whole_month)))
                 .join(F.broadcast(days.select(F.col(date).alias("_known"))), F.col("_before") == F.col("_known"))
                 .withColumn("date_key", date_key("_before")).select(*days.columns))
        return Star({**self.tables, calendar: moved}, self.relationships)
