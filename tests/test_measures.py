"""Measures and reports on small hand-built star tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vialflow.operators import measures, reports
from vialflow.operators.star import Star, dim_date


def D(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def star_tables(spark):
    products = spark.createDataFrame(
        [("P1", "Drug one", "Oncology"), ("P2", "Drug two", "Cardiology"),
         ("P3", "Drug two", None)],
        "product_id string, product_name string, therapeutic_area string")
    batches = spark.createDataFrame(
        [("B1", "P1"), ("B2", "P2"), ("B3", "P9"), ("B4", "P3")],
        "batch_id string, product_id string")
    shipments = spark.createDataFrame(
        [("S1", "B1", "DC1", D("2024-01-05"), 20240105, True, 2),
         ("S2", "B1", "DC1", D("2024-02-05"), 20240205, False, 9),
         ("S3", "B2", "DC2", D("2025-03-01"), 20250301, None, -1),
         ("S4", "B3", "DC9", D("2025-03-02"), 20250302, True, None),
         ("S5", None, None, None, None, False, 5),
         ("S6", "B4", "DC2", D("2019-06-01"), 20190601, True, 3)],
        "shipment_id string, batch_id string, dc_id string, ship_date date, "
        "ship_date_key int, temperature_excursion_flag boolean, transit_days int")
    return {"dim_product": products, "fact_batch_release": batches, "fact_shipment": shipments,
            "dim_date": dim_date(spark)}


def slice_rows(star, **kwargs):
    df = star.slice("fact_shipment", components=measures.excursion_components(),
                    measures=measures.excursion_measures(), **kwargs)
    return {tuple(r)[:-3]: tuple(r)[-3:] for r in df.collect()}


def test_slice_two_hops_keeps_unmatched_rows_in_null_groups(star_tables):
    star = Star(star_tables, measures.RELATIONSHIPS)
    rows = slice_rows(star, by=[("dim_product", "therapeutic_area"), ("dim_date", "year")])
    assert rows == {("Oncology", 2024): (2, 1, 0.5), ("Cardiology", 2025): (1, 0, 0.0),
                    (None, 2025): (1, 1, 1.0), (None, None): (2, 1, 0.5)}
    assert sum(v[0] for v in rows.values()) == 6


def test_slice_one_hop_and_filters_from_the_one_side(star_tables):
    star = Star(star_tables, measures.RELATIONSHIPS)
    by_year = slice_rows(star, by=[("dim_date", "year")])
    assert by_year[(2024,)] == (2, 1, 0.5)
    filtered = slice_rows(star, by=[("dim_date", "year")],
                          where=[("dim_product", "therapeutic_area",
                                  lambda c: c == F.lit("Oncology"))])
    assert filtered == {(2024,): (2, 1, 0.5)}
    with pytest.raises(ValueError):
        star.slice("fact_batch_release", by=[("dim_date", "year")],
                   components=measures.excursion_components(), measures={})


def test_dc_measures(spark, star_tables):
    shipments = star_tables["fact_shipment"]
    rates = {r["dc_id"]: (r["shipments"], r["excursions"], r["excursion_rate"])
             for r in measures.excursion_rate(shipments).collect()}
    assert rates["DC2"] == (2, 1, 0.5) and rates[None] == (1, 0, 0.0)
    on_time = {r["dc_id"]: r["on_time_shipments"] for r in
               measures.on_time_shipments(shipments).collect()}
    assert on_time == {"DC1": 1, "DC2": 2, "DC9": 0, None: 1}


def test_yoy_needs_a_prior_period(spark):
    events = spark.createDataFrame(
        [("E1", "B1", D("2024-03-10"), True), ("E2", "B1", D("2024-03-11"), False),
         ("E3", "B1", D("2025-03-01"), False), ("E4", "B1", D("2025-04-01"), True),
         ("E5", "B1", None, True)],
        "event_id string, batch_id string, report_date date, is_serious boolean")
    batches = spark.createDataFrame([("B1", "P1")], "batch_id string, product_id string")
    rows = {r["report_month"]: (r["sae_rate"], r["prior_sae_rate"], r["sae_rate_yoy"])
            for r in measures.sae_rate_yoy(events, batches).collect()}
    assert rows == {D("2024-03-01"): (0.5, None, None), D("2025-03-01"): (0.0, 0.5, -0.5),
                    D("2025-04-01"): (1.0, None, None)}
    zero = {r["report_month"]: r["sae_rate_yoy"] for r in
            measures.sae_rate_yoy(events, batches, missing_prior_as_zero=True).collect()}
    assert zero[D("2025-04-01")] == 1.0
    yearly = {r["report_month"]: r["sae_rate_yoy"] for r in
              measures.sae_rate_yoy(events, batches, grain="year").collect()}
    assert yearly[D("2025-01-01")] == pytest.approx(0.5 - 0.5)


def test_latest_date_is_taken_per_region_before_the_filter(spark):
    inventory = spark.createDataFrame(
        [(D("2026-06-30"), "DC1", "P1", False), (D("2026-06-29"), "DC2", "P1", True),
         (D("2026-06-29"), "DC3", "P1", True), (D("2026-06-30"), "DC3", "P2", None),
         (D("2026-06-28"), "DC9", "P1", True)],
        "snapshot_date date, dc_id string, product_id string, is_below_reorder boolean")
    dcs = spark.createDataFrame([("DC1", "EU"), ("DC2", "EU"), ("DC3", "APAC")],
                                "dc_id string, region string")
    rows = {r["region"]: (r["latest_snapshot_date"], r["dcs_below_reorder"])
            for r in measures.inventory_below_reorder(inventory, dcs).collect()}
    assert rows == {"EU": (D("2026-06-30"), 0), "APAC": (D("2026-06-30"), 0),
                    None: (D("2026-06-28"), 1)}
    alerts = reports.reorder_alerts(inventory.withColumn("on_hand_qty", F.lit(1))
                                    .withColumn("reorder_point", F.lit(2))).collect()
    assert alerts == []


def test_reorder_alerts_by_region_use_each_region_s_own_latest_date(spark):
    inventory = spark.createDataFrame(
        [(D("2026-06-30"), "DC1", "P1", 5, 10, True),    # EU latest date, below
         (D("2026-06-29"), "DC1", "P2", 5, 10, True),    # EU, an older date
         (D("2026-06-30"), "DC2", "P1", 10, 10, False),  # equal is not below
         (D("2026-06-20"), "DC3", "P1", 1, 9, True),     # APAC feed stopped early
         (D("2026-06-20"), "DC3", "P2", None, 9, None),  # NULL is not below
         (D("2026-06-25"), "DC9", "P1", 0, 3, True)],    # DC without a region
        "snapshot_date date, dc_id string, product_id string, on_hand_qty int, "
        "reorder_point int, is_below_reorder boolean")
    dcs = spark.createDataFrame([("DC1", "EU"), ("DC2", "EU"), ("DC3", "APAC")],
                                "dc_id string, region string")
    rows = sorted((r["region"] or "", r["snapshot_date"], r["dc_id"], r["product_id"])
                  for r in reports.reorder_alerts_by_region(inventory, dcs).collect())
    assert rows == [("", D("2026-06-25"), "DC9", "P1"), ("APAC", D("2026-06-20"), "DC3", "P1"),
                    ("EU", D("2026-06-30"), "DC1", "P1")]
    assert [r["dc_id"] for r in reports.reorder_alerts(inventory).collect()] == ["DC1"]


def test_calendar_covering_widens_to_whole_years_of_the_data(spark):
    from vialflow.operators.star import calendar_covering
    shipments = spark.createDataFrame([(D("2021-03-04"),), (None,)], "ship_date date")
    events = spark.createDataFrame([(D("2027-02-01"),)], "report_date date")
    calendar = calendar_covering(spark, [(shipments, "ship_date"), (events, "report_date")])
    bounds = calendar.agg(F.min("calendar_date"), F.max("calendar_date"), F.count("*")).first()
    assert tuple(bounds) == (D("2021-01-01"), D("2027-12-31"), 2556)
    empty = spark.createDataFrame([], "ship_date date")
    assert calendar_covering(spark, [(empty, "ship_date")]).count() == 1461


def test_calendar_matches_python_dates_day_by_day(spark):
    import calendar
    rows = {r["calendar_date"]: r for r in dim_date(spark).collect()}
    day, end = D("2023-01-01"), D("2026-12-31")
    expected_days = 0
    while day <= end:
        row = rows[day]
        assert row["date_key"] == day.year * 10000 + day.month * 100 + day.day
        assert (row["year"], row["quarter"], row["month"]) == (
            day.year, (day.month - 1) // 3 + 1, day.month)
        assert row["month_name"] == calendar.month_name[day.month]
        assert row["day_of_week"] == calendar.day_name[day.weekday()]
        assert row["is_weekend"] == (day.weekday() >= 5)
        expected_days += 1
        day += dt.timedelta(days=1)
    assert len(rows) == expected_days == 1461


def test_safety_summary_counts_events_per_batch_before_joining_batches(spark):
    import contextlib
    import io

    from vialflow.plans import gold
    # A third of the events carry one batch and a few carry none.
    events = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("B0"))
        .when(F.col("id") % 100 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("B"), (F.col("id") % 50).cast("string"))).alias("batch_id"),
        F.lit(D("2026-05-10")).alias("report_date"),
        (F.col("id") % 4 == 0).alias("is_serious"))
    batches = spark.createDataFrame([(f"B{i}", f"P{i % 2}") for i in range(50)],
                                    "batch_id string, product_id string")
    summary = gold.gold_safety_signal_summary(events, batches)
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        summary.explain()
    plan = shown.getvalue()
    join = plan.index("Join")
    # Printed root first: an aggregate keyed by batch_id sits below the join.
    assert "HashAggregate(keys=[batch_id" in plan[join:]
    rows = {r["product_id"]: (r["events_total"], r["sae_total"]) for r in summary.collect()}
    expected = {}
    for i in range(3000):
        batch = "B0" if i % 3 == 0 else (None if i % 100 == 1 else f"B{i % 50}")
        product = None if batch is None else f"P{int(batch[1:]) % 2}"
        total, sae = expected.get(product, (0, 0))
        expected[product] = (total + 1, sae + (i % 4 == 0))
    assert rows == expected
