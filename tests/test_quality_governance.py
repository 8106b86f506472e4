"""Table checks, the results log and gate, and per-viewer policies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vialflow.operators import governance, quality


def rows_of(df):
    return {(r["check_name"], r["table_name"]): (r["passed"], r["detail"]) for r in df.collect()}


def test_uniqueness_counts_null_as_one_value(spark):
    unique = spark.createDataFrame([("1",), (None,)], "k string")
    dup = spark.createDataFrame([("1",), (None,), (None,)], "k string")
    assert rows_of(quality.uniqueness(unique, "t", "k")) == {
        ("uniqueness:k", "t"): (True, "2 rows, 2 distinct k")}
    assert rows_of(quality.uniqueness(dup, "t", "k")) == {
        ("uniqueness:k", "t"): (False, "3 rows, 2 distinct k")}


def test_null_foreign_key_is_an_orphan(spark):
    child = spark.createDataFrame([("a",), (None,), ("zz",), ("a",)], "fk string")
    parent = spark.createDataFrame([("a",), (None,)], "pk string")
    result = rows_of(quality.referential_integrity(child, "c", "fk", parent, "p", "pk"))
    assert result == {("referential_integrity:fk->p", "c"): (False, "2 orphaned rows")}


def test_empty_table_passes_completeness_and_uniqueness_but_not_freshness(spark):
    empty = spark.createDataFrame([], "k string, v string, _ingested_ts timestamp")
    checks = rows_of(quality.table_checks(empty, "t", ["k", "v"], "k"))
    assert checks == {("completeness:k", "t"): (True, "0 null rows"),
                      ("completeness:v", "t"): (True, "0 null rows"),
                      ("uniqueness:k", "t"): (True, "0 rows, 0 distinct k")}
    fresh = rows_of(quality.freshness(empty, "t"))
    assert fresh == {("freshness:has_data", "t"): (False, "max _ingested_ts=None")}


def test_completeness_counts_nulls_not_empty_strings(spark):
    df = spark.createDataFrame([("",), (None,), ("x",)], "c string")
    assert rows_of(quality.completeness(df, "t", ["c"])) == {
        ("completeness:c", "t"): (False, "1 null rows")}


def test_freshness_with_maximum_age(spark):
    now = dt.datetime(2026, 7, 10)
    df = spark.createDataFrame([(dt.datetime(2026, 7, 1, 12, 0),)], "_ingested_ts timestamp")
    assert rows_of(quality.freshness(df, "t"))[("freshness:has_data", "t")] == (
        True, "max _ingested_ts=2026-07-01 12:00:00")
    assert rows_of(quality.freshness(df, "t", max_age_days=30, now=now))[
        ("freshness:has_data", "t")][0] is True
    assert rows_of(quality.freshness(df, "t", max_age_days=5, now=now))[
        ("freshness:has_data", "t")][0] is False


def test_log_appends_merges_columns_and_gate_reads_latest_run(spark, tmp_path):
    log = str(tmp_path / "log")
    run1 = dt.datetime(2026, 1, 1)
    run2 = dt.datetime(2026, 1, 2)
    first = spark.createDataFrame([("c1", "t", False, "bad"), ("c2", "t", True, "")],
                                  "check_name string, table_name string, passed boolean, "
                                  "detail string")
    quality.append_log(quality.stamp_run(first, run1), log)
    second = spark.createDataFrame([("c1", "t", True, "", "extra")],
                                   "check_name string, table_name string, passed boolean, "
                                   "detail string, note string")
    quality.append_log(quality.stamp_run(second, run2), log)
    history = quality.read_log(spark, log)
    assert history.count() == 3
    assert history.filter(F.col("run_ts") == F.lit(run1)).select("note").distinct().first()[0] \
        is None
    verdict = quality.gate(history).first()
    assert (verdict["checks_total"], verdict["checks_passed"], verdict["failed_checks"]) == (
        1, 1, [])
    health_all = quality.run_health_summary(history, spark.range(7)).first()
    assert (health_all["failed_checks"], health_all["shipments"]) == (1, 7)
    assert quality.run_health_summary(history, spark.range(7), latest_only=True).first()[
        "failed_checks"] == 0


def test_gate_raises_with_sorted_failures(spark):
    log = spark.createDataFrame([("b", "t", False, "", dt.datetime(2026, 1, 1)),
                                 ("a", "u", False, "", dt.datetime(2026, 1, 1)),
                                 ("c", "t", True, "", dt.datetime(2026, 1, 1))],
                                quality.LOG_SCHEMA)
    verdict = quality.gate(log)
    assert verdict.first()["failed_checks"] == ["a on u", "b on t"]
    with pytest.raises(quality.QualityGateError) as error:
        quality.enforce_gate(verdict)
    assert error.value.failed == ["a on u", "b on t"]


# Membership rows made up for the test, with near misses of the admin group.
MEMBERS = [("alice", "admins"), ("bob", "Admins"), ("carol", "admins "), (" dave", "admins"),
           ("erin", "viewers")]


def test_membership_is_exact(spark):
    members = spark.createDataFrame(MEMBERS, "user_name string, group_name string")
    assert governance.is_member(members, "alice") is True
    for viewer in ("bob", "carol", "dave", " dave ", "erin", "nobody"):
        assert governance.is_member(members, viewer) is False


def test_mask_and_filter_for_members_and_others(spark):
    sites = spark.createDataFrame([("S1", "PI-1"), ("S2", None)],
                                  "site_id string, principal_investigator string")
    assert [r[1] for r in governance.column_mask(sites, True).orderBy("site_id").collect()] == [
        "PI-1", None]
    assert [r[1] for r in governance.column_mask(sites, False).orderBy("site_id").collect()] == [
        "REDACTED", "REDACTED"]
    events = spark.createDataFrame([("E1", "SAE"), ("E2", None), ("E3", "sae"), ("E4", "Mild")],
                                   "event_id string, severity string")
    assert governance.row_filter(events, True).count() == 4
    assert [r[0] for r in governance.row_filter(events, False).orderBy("event_id").collect()] == [
        "E3", "E4"]


def test_policy_on_missing_column_raises(spark):
    df = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(governance.PolicyError):
        governance.column_mask(df, False)
    with pytest.raises(governance.PolicyError):
        governance.row_filter(df, False)


def test_tags_survive_parquet_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("S1", "PI-1")], "site_id string, principal_investigator string")
    tagged = governance.tag_columns(df, "dim_site")
    path = str(tmp_path / "dim_site")
    tagged.write.parquet(path)
    listed = governance.list_tags(spark, {"dim_site": spark.read.parquet(path)}).collect()
    assert [tuple(r) for r in listed] == [
        ("dim_site", "principal_investigator", "sensitivity", "confidential")]


def test_governed_views_report_a_tag_that_cannot_apply(spark):
    sites = spark.createDataFrame([("S1", "PI-1")], "site_id string, principal_investigator string")
    events = spark.createDataFrame([("E1", "SAE", "18-29")],
                                   "event_id string, severity string, patient_age_band string")
    outcome = governance.governed_views(spark, sites, events, "usr_a", member=False)
    governance.governed_views(spark, sites, events, "Usr_A", member=True)
    result = {(r["policy"], r["table_name"], r["column_name"]): r["applied"]
              for r in outcome.collect()}
    assert result[("mask", "dim_site", "principal_investigator")] is True
    assert result[("tag", "fact_batch_release", "qc_status")] is False
    assert len(result) == 6
    # A later call for an admin leaves the other viewer's views as they are.
    view = governance.viewer_view
    assert spark.table(view("fact_adverse_event", "usr_a")).count() == 0
    assert spark.table(view("dim_site", "usr_a")).first()["principal_investigator"] == "REDACTED"
    assert spark.table(view("dim_site", "Usr_A")).first()["principal_investigator"] == "PI-1"


def test_health_summary_after_one_suite_run_counts_its_failures(spark, sf_small):
    from vialflow.jobs import quality as quality_jobs
    from vialflow.plans.model import Layers
    suite = quality_jobs.dq_suite(spark, sf_small).collect()
    health = quality_jobs.run_health_summary(spark, sf_small).first()
    assert len(suite) == 25
    assert health["failed_checks"] == sum(1 for r in suite if not r["passed"])
    assert health["shipments"] == Layers(spark, sf_small).fact_shipment().count()


def test_suite_is_the_four_check_families_with_one_run_time(spark, sf_small):
    from collections import Counter

    from vialflow.jobs import quality as quality_jobs
    suite = quality_jobs.dq_suite(spark, sf_small).collect()
    assert len({r["run_ts"] for r in suite}) == 1
    families = [quality_jobs.dq_completeness, quality_jobs.dq_uniqueness,
                quality_jobs.dq_referential_integrity, quality_jobs.dq_freshness]
    parts = Counter(tuple(r) for job in families for r in job(spark, sf_small).collect())
    assert Counter(tuple(r)[:4] for r in suite) == parts


def test_governed_export_writes_what_the_viewer_may_see(spark, sf_small, tmp_path):
    from vialflow.jobs.governed import governed_export
    from vialflow.plans.model import Layers
    layers = Layers(spark, sf_small)
    events = layers.fact_adverse_event()
    sites = layers.dim_site()
    for viewer, admin in (("usr_0025", True), ("usr_0042", False), ("nobody", False)):
        root = str(tmp_path / viewer)
        counts = {r["table_name"]: r["row_count"]
                  for r in governed_export(spark, sf_small, viewer, root).collect()}
        site_copy = spark.read.parquet(f"{root}/dim_site")
        event_copy = spark.read.parquet(f"{root}/fact_adverse_event")
        assert counts["dim_site"] == sites.count()
        if admin:
            assert counts["fact_adverse_event"] == events.count()
            assert (sorted(site_copy.select("principal_investigator").collect(), key=str)
                    == sorted(sites.select("principal_investigator").collect(), key=str))
        else:
            visible = events.filter(F.col("severity").isNotNull() & (F.col("severity") != "SAE"))
            assert counts["fact_adverse_event"] == visible.count()
            assert event_copy.filter(F.col("severity") == "SAE").count() == 0
            assert {r[0] for r in site_copy.select("principal_investigator").distinct()
                    .collect()} == {"REDACTED"}
