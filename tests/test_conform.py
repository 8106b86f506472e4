"""Deduplication, typing and row expectations on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from vialflow.operators.conform import (expectation_metrics, expect_warn,
                                        first_per_key, silver_from_bronze)
from vialflow.plans.entities import BATCHES, SHIPMENTS, Rule

T1 = dt.datetime(2024, 1, 1, 8, 0)
T2 = dt.datetime(2024, 1, 2, 8, 0)


def bronze_shipments(spark, rows):
    """rows: (shipment_id, batch_id, quantity, received, ingested, file)."""
    data = [(sid, bid, "DC001", "SITE1", "2024-01-01", rec, qty, "Carrier", "False", None, ts, f)
            for sid, bid, qty, rec, ts, f in rows]
    return spark.createDataFrame(data, SHIPMENTS.bronze_schema())


def test_first_arrival_wins_and_ties_break_on_values(spark):
    df = spark.createDataFrame(
        [("k", T2, "b", "x"), ("k", T1, "b", "z"), ("k", T1, "a", "y"), ("k", T1, "a", None),
         (None, T2, "c", "p"), (None, T1, "c", "q")],
        "key string, ts timestamp, file string, v string")
    out = {r["key"]: (r["file"], r["v"]) for r in
           first_per_key(df, ["key"], ["ts", "file"]).collect()}
    assert out == {"k": ("a", None), None: ("c", "q")}


def test_dedup_is_idempotent_and_counts_add_up(spark):
    rows = [(f"S{i % 7}" if i % 11 else None, "B1", "5", "2024-01-03", T1 if i % 2 else T2,
             f"f{i % 3}") for i in range(60)]
    df = bronze_shipments(spark, rows)
    once = first_per_key(df, ["shipment_id"], ["_ingested_ts", "_source_file"])
    twice = first_per_key(once, ["shipment_id"], ["_ingested_ts", "_source_file"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()),
                                                                  key=repr)
    kept = once.count()
    assert kept == df.select("shipment_id").distinct().count() == 8
    removed = df.count() - kept
    assert kept + removed == 60


def test_dedup_precedes_rules(spark):
    # First copy has quantity 0 (dropped), a later corrected copy has 7: no row.
    df = bronze_shipments(spark, [("S1", "B1", "0", "2024-01-03", T1, "f1"),
                                  ("S1", "B1", "7", "2024-01-03", T2, "f2")])
    assert silver_from_bronze(df, SHIPMENTS).count() == 0


def test_first_copy_wins_over_correction(spark):
    df = bronze_shipments(spark, [("S1", "B1", "5", "2024-01-03", T1, "f1"),
                                  ("S1", "B1", "6", "2024-01-03", T2, "f2")])
    assert [r["quantity_units"] for r in silver_from_bronze(df, SHIPMENTS).collect()] == [5]


def test_junk_quantity_is_dropped_and_counted(spark):
    df = bronze_shipments(spark, [("S1", "B1", "abc", "2024-01-03", T1, "f1"),
                                  ("S2", "B1", "3", "2023-12-31", T1, "f1"),
                                  ("S3", None, "3", None, T1, "f1")])
    silver = silver_from_bronze(df, SHIPMENTS).collect()
    assert [(r["shipment_id"], r["_warnings"]) for r in silver] == [
        ("S2", ["received_after_shipped"])]
    from vialflow.operators.conform import conform_types
    first = conform_types(first_per_key(df, ["shipment_id"], ["_ingested_ts", "_source_file"]),
                          SHIPMENTS)
    metrics = {r["rule_name"]: (r["passed_rows"], r["failed_rows"])
               for r in expectation_metrics(first, SHIPMENTS).collect()}
    assert metrics == {"valid_ids": (2, 1), "positive_quantity": (2, 1),
                       "received_after_shipped": (1, 2)}


def test_silver_batches_typing_and_audit(spark):
    rows = [("BATCH1", "P1", "2024-01-01", "2026-01-01", "1,200", "Released", "2024-01-10", T1,
             "drug_batches/a"),
            ("BATCH2", "P1", "2024-01-01", "2024-01-01", "500", "released", None, T1,
             "drug_batches/a"),
            ("BATCH3", "P1", "2024-01-01", "2024-01-01", "500", "Quarantined", "", T1,
             "drug_batches/a")]
    df = spark.createDataFrame(rows, BATCHES.bronze_schema())
    out = {r["batch_id"]: r for r in silver_from_bronze(df, BATCHES).collect()}
    assert set(out) == {"BATCH1", "BATCH3"}
    assert out["BATCH1"]["batch_size_units"] is None
    assert out["BATCH1"]["_warnings"] == []
    assert out["BATCH3"]["_warnings"] == ["expiry_after_manufacture"]
    assert out["BATCH3"]["qc_release_date"] is None
    assert out["BATCH1"]["_source_system"] == "MES"
    assert out["BATCH1"]["_valid_from"] == T1


def test_warn_rule_with_null_input_fails(spark):
    df = spark.createDataFrame([(1, None), (2, 3)], "a int, b int")
    out = expect_warn(df, [Rule("b_above_a", "b > a", "warn")]).orderBy("a").collect()
    assert [r["_warnings"] for r in out] == [["b_above_a"], []]


def test_null_keys_collapse_to_one_row(spark):
    df = bronze_shipments(spark, [(None, "B1", "5", "2024-01-03", T1, "f1"),
                                  (None, "B2", "5", "2024-01-03", T1, "f0")])
    first = first_per_key(df, ["shipment_id"], ["_ingested_ts", "_source_file"]).collect()
    assert len(first) == 1 and first[0]["_source_file"] == "f0"
    assert silver_from_bronze(df, SHIPMENTS).filter(F.col("shipment_id").isNull()).count() == 0


def test_dedup_reduces_a_hot_key_before_the_shuffle(spark):
    from vialflow.operators.conform import first_per_key
    # A third of the rows share one key; the rest are unique.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.col("id").cast("string"))
        .alias("k"), F.col("id").alias("arrival"), (F.col("id") * 7).alias("v"))
    first = first_per_key(rows, ["k"], ["arrival"])
    import contextlib
    import io
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        first.explain()
    plan = shown.getvalue()
    # Printed root first: the partial aggregate sits below the shuffle.
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(k")
    hot = first.filter(F.col("k") == "HOT").collect()
    assert [(r["arrival"], r["v"]) for r in hot] == [(0, 0)]
    assert first.count() == 20001


def test_tasks_that_deduplicate_read_small_parts_unless_told_otherwise(spark):
    from vialflow.session import READ_SIZE
    free, told = spark.newSession(), spark.newSession()
    told.conf.set(READ_SIZE, "64m")
    for session in (free, told):
        first_per_key(session.range(3).withColumn("v", F.lit("x")), ["id"], ["v"])
    assert (free.conf.get(READ_SIZE), told.conf.get(READ_SIZE)) == ("16m", "64m")
