"""Every job that has reference SQL must return exactly what the SQL returns,
on the clean-ish scaled tables and on the small table set with nulls,
repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from vialflow.jobs.catalog import JOBS
from vialflow.jobs.oracle import oracle_queries

ORACLE = oracle_queries()
CHECKED = sorted(name for name in ORACLE if name in JOBS)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    source = str(data_root / "odd")
    assert_same(JOBS[name](spark, source), ORACLE[name], source)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, sf_mid, name):
    assert_same(JOBS[name](spark, sf_mid), ORACLE[name], sf_mid)


def test_ranking_is_ordered(spark, sf_mid):
    rows = JOBS["safety_vs_release_ranking"](spark, sf_mid).collect()
    keys = [(-r["sae_rate_pct"], r["product_id"], r["report_month"]) for r in rows]
    assert rows and keys == sorted(keys)


def test_summary_totals_equal_fact_counts(spark, sf_mid):
    events = JOBS["fact_adverse_event"](spark, sf_mid).count()
    summary = JOBS["gold_safety_signal_summary"](spark, sf_mid)
    assert summary.agg(F.sum("events_total")).first()[0] == events
    shipments = JOBS["fact_shipment"](spark, sf_mid).count()
    assert JOBS["star_slice"](spark, sf_mid).agg(F.sum("shipments")).first()[0] == shipments
    assert JOBS["gold_supply_chain_kpis"](spark, sf_mid).agg(
        F.sum("shipments_total")).first()[0] == shipments


def test_metrics_cover_every_distinct_key(spark, sf_mid):
    metrics = JOBS["expectation_metrics"](spark, sf_mid).collect()
    assert len(metrics) == 9
    for row in metrics:
        assert row["passed_rows"] + row["failed_rows"] > 0
    by_table = {}
    for row in metrics:
        by_table.setdefault(row["table_name"], set()).add(row["passed_rows"] + row["failed_rows"])
    assert all(len(totals) == 1 for totals in by_table.values())
