"""Incremental summaries, stored layouts and measures that don't add up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import normalize, spark_rows
from vialflow.jobs.analytics import star_schema
from vialflow.operators import measures
from vialflow.operators.star import Additive, Star, dim_date
from vialflow.plans import gold, summaries
from vialflow.plans.model import Layers


def stamps(root):
    """Name and time of every part file of the summaries, by month folder."""
    return {os.path.join(folder, file): os.stat(os.path.join(folder, file)).st_mtime_ns
            for folder, _, files in os.walk(root) for file in files if "/gold_" in folder and file.endswith(".parquet")}


def test_refreshes_rewrite_touched_months_and_equal_a_rebuild(spark, sf_small, tmp_path):
    layers, root = Layers(spark, sf_small), str(tmp_path / "summaries")
    facts = summaries.store_dated_facts(spark, layers, str(tmp_path / "facts"))
    last = max(fact.agg(F.max("as_of")).first()[0] for fact in facts.values())
    before = last.replace(year=last.year - 1)
    summaries.refresh_summaries(spark, facts, root, before)
    old = stamps(root)
    summaries.refresh_summaries(spark, facts, root, last)
    new = stamps(root)
    touched = {(summary.name, month) for summary in summaries.summaries()
               for month in summaries.touched_months(facts, summary, before, last)}
    kept = set(old) & set(new)
    assert kept and all(old[path] == new[path] for path in kept)
    for path in set(old) ^ set(new):
        name, month = path.split("/")[-3:-1]
        month = month.removeprefix("month=")
        assert (name, None if month.startswith("__") else dt.date.fromisoformat(month)) in touched
    for name in gold.SUMMARIES:
        assert normalize(spark_rows(summaries.read_summary(spark, root, name))[1]) == normalize(
            spark_rows(layers.gold_table(name))[1])
    history = summaries.read_history(spark, root).count()
    summaries.refresh_summaries(spark, facts, root, last)               # nothing new
    assert summaries.read_history(spark, root).count() == history and stamps(root) == new


def test_stored_facts_join_in_place_and_prune_months(spark, sf_small, tmp_path):
    facts = summaries.store_dated_facts(spark, Layers(spark, sf_small), str(tmp_path / "facts"))
    events, batches = facts["fact_adverse_event"], facts["fact_batch_release"]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")           # the tables of this test would be broadcast
    try:
        joined = summaries.event_counts(events.where("month >= '2026-01-01'"), batches, summaries.summaries()[2])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(month" in plan


def test_latest_distinct_counts_under_any_grouping_and_filter(spark, sf_small):
    star = star_schema(Layers(spark, sf_small))
    stock = [r.asDict() for r in star.tables["fact_inventory_snapshot"].collect()]
    region = {r["dc_id"]: r["region"] for r in star.tables["dim_distribution_center"].collect()}
    area = {r["product_id"]: r["therapeutic_area"] for r in star.tables["dim_product"].collect()}
    wanted = sorted({a for a in area.values() if a})[0]
    groups = {}
    for row in stock:
        if area.get(row["product_id"]) == wanted:
            groups.setdefault(region.get(row["dc_id"]), []).append(row)
    expected = {}
    for key, rows in groups.items():
        latest = max(r["snapshot_date"] for r in rows)
        expected[key] = (latest, len({r["dc_id"] for r in rows if r["snapshot_date"] == latest and r["is_below_reorder"]}))
    found = star.latest_distinct("fact_inventory_snapshot", [("dim_distribution_center", "region")], "dc_id", "snapshot_date",
                                 "is_below_reorder", where=[("dim_product", "therapeutic_area", lambda c: c == wanted)])
    assert {r["region"]: (r["latest_date"], r["flagged"]) for r in found.collect()} == expected
    whole = star.latest_distinct("fact_inventory_snapshot", [("dim_distribution_center", "region")], "dc_id",
                                 "snapshot_date", "is_below_reorder")
    measure = measures.inventory_below_reorder(star.tables["fact_inventory_snapshot"], star.tables["dim_distribution_center"])
    assert normalize(spark_rows(whole)[1]) == normalize(spark_rows(measure)[1])


def test_year_earlier_covers_leap_days_and_partial_periods(spark):
    days = ["2023-02-28", "2023-03-10", "2024-02-28", "2024-02-29", "2024-03-10", "2024-03-11", "2025-02-28", "2022-12-31"]
    fact = spark.createDataFrame([(int(d.replace("-", "")),) for d in days], "ship_date_key int")
    star = Star({"dim_date": dim_date(spark), "fact_shipment": fact}, measures.RELATIONSHIPS).year_earlier()

    def counts(*by, where=()):
        found = star.slice("fact_shipment", [("dim_date", c) for c in by], [Additive("n", lambda: F.count("*"))],
                           {"n": lambda: F.col("n")}, where)
        return {tuple(r)[:-1]: r["n"] for r in found.where("year is not null" if by else "true").collect()}

    # February 2025 stands for all of February 2024; both its last days in 2024 for 28 February 2023 once.
    assert counts("year", "month") == {(2024, 2): 1, (2024, 3): 1, (2025, 2): 2, (2025, 3): 2, (2026, 2): 1}
    until_tenth = [("dim_date", "calendar_date", lambda c: c.between("2025-03-01", "2025-03-10"))]
    assert counts(where=until_tenth) == {(): 1}
