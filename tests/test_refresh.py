"""Full refresh runs over small landing tables: passed, repeated and failed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vialflow.operators.quality import QualityGateError, read_log
from vialflow.plans.entities import BY_NAME
from vialflow.plans.refresh import Warehouse, from_landing_tables, full_refresh
from vialflow.streaming.bronze import read_bronze

# One row of each entity, made up for the test, that fits all the others.
ROWS = {
    "clinical_trial_sites": ("S1", "Site", "FR", "EU", "Oncology", "PI-1", "2024-01-01", "Active"),
    "drug_products": ("P1", "Drug", "99001-001-01", "Tablet", "5", "Oncology", "True"),
    "distribution_centers": ("D1", "Centre", "FR", "EU", "100"),
    "drug_batches": ("B1", "P1", "2024-01-01", "2026-01-01", "10", "Released", "2024-01-05"),
    "shipments": ("H1", "B1", "D1", "S1", "2024-02-01", "2024-02-03", "5", "Atlas", "False", None),
    "adverse_events": ("E1", "B1", "S1", "2024-03-01", "SAE", "Rash", "18-29", "F", "True"),
    "inventory_snapshots": ("2024-02-01", "D1", "P1", "5", "10"),
}


def land(spark, folder, name, values, day=1):
    columns = [*BY_NAME[name].column_names, "landed_file", "landed_ts"]
    row = (*values, f"{name}/{day}.csv", dt.datetime(2024, 4, day))
    types = ", ".join(f"{c} {'timestamp' if c == 'landed_ts' else 'string'}" for c in columns)
    spark.createDataFrame([row], types).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_refresh_exports_when_all_checks_pass_and_stops_when_one_fails(spark, tmp_path):
    source, warehouse, export = (str(tmp_path / part) for part in ("landing", "warehouse", "export"))
    for name, values in ROWS.items():
        land(spark, source, name, values)
    members = spark.createDataFrame([("ann", "admins")], "user_name string, group_name string")

    def run(root, **options):
        rows = full_refresh(spark, from_landing_tables(spark, source), warehouse, members, root, "bob", **options)
        return {r["table_name"]: (r["row_count"], r["exported"]) for r in rows.collect()}

    def logged():
        return read_log(spark, Warehouse(warehouse).results_log).count()

    first = run(export)
    assert len(first) == 11 and all(exported for _, exported in first.values())
    assert first["fact_shipment"] == (1, True)
    copy = spark.read.parquet(f"{export}/dim_site")
    assert "confidential" in str(copy.schema["principal_investigator"].metadata)
    # A repeated run without new rows changes nothing but the log.
    assert run(export) == first and logged() == 50
    shipments = BY_NAME["shipments"]
    assert read_bronze(spark, shipments, Warehouse(warehouse).bronze(shipments)).count() == 1
    assert not any(exported for _, exported in run("").values())

    land(spark, source, "shipments", ("H2", "B1", "unknown", *ROWS["shipments"][3:]), day=2)
    other = str(tmp_path / "other")
    with pytest.raises(QualityGateError, match="dc_id->dim_distribution_center on fact_shipment"):
        run(other)
    assert logged() == 100 and not (tmp_path / "other").exists()
    assert run(other, stop_on_failure=False)["fact_shipment"] == (2, False)
    assert spark.sql("SELECT * FROM spark_catalog.supply_chain.dq_results").count() == 125


def test_later_rows_append_once_to_bronze_and_silver(spark, tmp_path):
    from vialflow.jobs.streams import bronze, silver
    source, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    land(spark, source, "drug_batches", ROWS["drug_batches"])
    assert silver(spark, source, "drug_batches", warehouse).count() == 1
    land(spark, source, "drug_batches", ("B1", "P2", *ROWS["drug_batches"][2:]), day=2)
    land(spark, source, "drug_batches", ("B2", "P2", *ROWS["drug_batches"][2:]), day=3)
    kept = silver(spark, source, "drug_batches", warehouse)
    assert {(r["batch_id"], r["product_id"]) for r in kept.collect()} == {("B1", "P1"), ("B2", "P2")}
    assert bronze(spark, source, "drug_batches", warehouse).count() == 3


def test_dictionary_quarantine_and_history_agree_with_their_tables(spark, sf_small):
    from vialflow.jobs import audit, publishing, quality
    listed = publishing.gold_data_dictionary(spark, sf_small).collect()
    assert {(r["table_name"], r["column_name"]) for r in listed if r["tag_key"]} == {
        ("dim_site", "principal_investigator"), ("fact_adverse_event", "severity"),
        ("fact_adverse_event", "patient_age_band"), ("fact_batch_release", "qc_status")}
    assert {r["table_rows"] for r in listed if r["table_name"] == "dq_results"} == {25}
    dropped = audit.landing_reconciliation(spark, sf_small).agg(F.sum("dropped_rows")).first()[0]
    quarantine = spark.table("spark_catalog.supply_chain.quarantined_rows")
    assert quarantine.count() == dropped > 0
    history = quality.dq_monthly_history(spark, sf_small)
    last = history.where(F.col("as_of") == history.agg(F.max("as_of")).first()[0])
    keys = ["check_name", "table_name", "passed"]
    assert sorted(map(tuple, last.select(*keys).collect())) == sorted(
        map(tuple, quality.dq_suite(spark, sf_small).select(*keys).collect()))
