"""Incremental bronze and silver runs over hand-written landed files."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vialflow.plans.entities import SHIPMENTS
from vialflow.plans.refresh import register_bronze
from vialflow.session import READ_SIZE
from vialflow.streaming.bronze import (BronzeLocations, await_queries, ingest_landing,
                                       read_bronze, start_table_ingest)
from vialflow.streaming.silver import (SilverLocations, conform_stream, read_rule_metrics,
                                       read_silver, start_conform)
from vialflow.operators.conform import silver_columns

OLD_HEADER = ("shipment_id,batch_id,dc_id,site_id,ship_date,received_date,quantity_units,"
              "carrier,temperature_excursion_flag")
NEW_HEADER = OLD_HEADER + ",tracking_no"


def land(root, name, lines, arrival):
    path = os.path.join(root, "shipments", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    stamp = arrival.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def locations(base):
    bronze = BronzeLocations(f"{base}/bronze", f"{base}/cp_bronze", f"{base}/schema/cols.json")
    silver = SilverLocations(f"{base}/silver", f"{base}/cp_silver", f"{base}/seen",
                             f"{base}/metrics")
    return bronze, silver


def run(spark, landing, bronze, silver):
    ingest_landing(spark, SHIPMENTS, landing, bronze)
    conform_stream(spark, SHIPMENTS, bronze, silver)


def silver_rows(spark, silver):
    return {r["shipment_id"]: r for r in
            read_silver(spark, silver, silver_columns(SHIPMENTS)).collect()}


def test_two_runs_restart_new_column_and_repeated_keys(spark, tmp_path):
    landing = str(tmp_path / "landing")
    bronze, silver = locations(str(tmp_path / "wh"))
    # Run 1: an extensionless file without tracking_no, with a repeated row,
    # a zero quantity and a value carrying commas, quotes and blanks.
    land(landing, "2025/06/01/wms_a", [
        OLD_HEADER,
        'S1,B1,DC001,SITE1,2025-05-30,2025-06-01,5,"Polar, ""Cold"" ",True',
        'S1,B1,DC001,SITE1,2025-05-30,2025-06-01,5,"Polar, ""Cold"" ",True',
        "S2,B1,DC001,SITE1,2025-05-30,2025-06-01,0,Atlas,False",
        'S4,B2,DC002,SITE2,2025-05-30,,"",Atlas,N/A',
    ], dt.datetime(2025, 6, 1, 6, 0))
    run(spark, landing, bronze, silver)
    assert read_bronze(spark, SHIPMENTS, bronze).count() == 4
    first = silver_rows(spark, silver)
    assert set(first) == {"S1"}
    assert first["S1"]["carrier"] == 'Polar, "Cold" '
    assert first["S1"]["temperature_excursion_flag"] is True
    assert first["S1"]["_source_file"] == "shipments/2025/06/01/wms_a"

    # Run 2 (a fresh query on the same checkpoints, as after a restart): a new
    # file adds tracking_no, corrects S1 and re-sends S2 with a valid quantity.
    land(landing, "2025/07/02/wms_b.csv", [
        NEW_HEADER,
        "S1,B1,DC001,SITE1,2025-05-30,2025-06-01,6,Atlas,False,TRK1",
        "S2,B1,DC001,SITE1,2025-05-30,2025-06-01,9,Atlas,False,TRK2",
        "S3,B3,DC003,SITE3,2025-07-01,2025-06-30,7,Atlas,FALSE,TRK3",
    ], dt.datetime(2025, 7, 2, 6, 0))
    run(spark, landing, bronze, silver)
    raw = read_bronze(spark, SHIPMENTS, bronze)
    assert raw.columns[-3:] == ["tracking_no", "_ingested_ts", "_source_file"]
    assert raw.count() == 7
    assert raw.filter("_source_file = 'shipments/2025/06/01/wms_a'").filter(
        "tracking_no IS NULL").count() == 4
    empty = raw.filter("shipment_id = 'S4'").first()
    assert empty["quantity_units"] == "" and empty["received_date"] is None
    second = silver_rows(spark, silver)
    # S1 keeps its first copy, S2's first copy was dropped and hides the later one.
    assert set(second) == {"S1", "S3"}
    assert second["S1"]["quantity_units"] == 5
    assert second["S3"]["_warnings"] == ["received_after_shipped"]
    assert second["S3"]["_ingested_ts"] == dt.datetime(2025, 7, 2, 6, 0)

    # Run 3: nothing new arrives; nothing changes.
    run(spark, landing, bronze, silver)
    assert read_bronze(spark, SHIPMENTS, bronze).count() == 7
    assert set(silver_rows(spark, silver)) == {"S1", "S3"}
    metrics = {r["rule_name"]: (r["passed_rows"], r["failed_rows"])
               for r in read_rule_metrics(spark, silver).collect()}
    assert metrics["positive_quantity"] == (2, 2)
    assert metrics["valid_ids"] == (4, 0)


def test_old_files_odd_names_and_later_columns_all_arrive(spark, tmp_path):
    """A backfilled file far older than the newest one is ingested, names that
    look like patterns or need encoding are kept, and the registered table has
    every declared column before any file carries it."""
    landing = str(tmp_path / "landing")
    bronze, silver = locations(str(tmp_path / "wh"))
    row = "B1,DC001,SITE1,2025-05-30,2025-06-01,5,Atlas,False"
    land(landing, "2025/07/02/new.csv", [OLD_HEADER, f"S1,{row}"], dt.datetime(2025, 7, 2))
    run(spark, landing, bronze, silver)
    table = register_bronze(spark, SHIPMENTS, bronze)
    assert spark.sql(f"SELECT tracking_no FROM {table}").first()["tracking_no"] is None
    names = ["2025/06/01/back fill+1.csv", "2025/07/03/part[1]{a}.csv"]
    land(landing, names[0], [OLD_HEADER, f"S2,{row}"], dt.datetime(2025, 6, 1))
    land(landing, names[1], [NEW_HEADER, f"S3,{row},T9"], dt.datetime(2025, 7, 3))
    run(spark, landing, bronze, silver)
    register_bronze(spark, SHIPMENTS, bronze)
    found = {r["shipment_id"]: (r["_source_file"], r["tracking_no"]) for r in spark.table(table).collect()}
    assert found["S2"] == ("shipments/" + names[0], None)
    assert found["S3"] == ("shipments/" + names[1], "T9")
    assert set(silver_rows(spark, silver)) == {"S1", "S2", "S3"}


LANDED = "shipment_id string, quantity_units string, landed_file string, landed_ts timestamp"


def landed_rows(*files):
    """Made-up shipments: each file is its name and the ids in it."""
    return [(key, "5", f"shipments/{name}", dt.datetime(2025, 1, 1 + day)) for day, (name, keys) in enumerate(files)
            for key in keys]


def ingested(spark, bronze):
    return sorted((r["shipment_id"], r["_source_file"].split("/")[1]) for r in read_bronze(spark, SHIPMENTS, bronze).collect())


def test_replaced_landing_tables_lose_and_repeat_no_row(spark, tmp_path):
    table, bronze = str(tmp_path / "shipments.parquet"), locations(str(tmp_path / "wh"))[0]

    def land_table(*files):
        """Replace the single file of the table."""
        rows = [dict(zip(["shipment_id", "quantity_units", "landed_file", "landed_ts"], row)) for row in landed_rows(*files)]
        pq.write_table(pa.Table.from_pylist(rows), table)
        await_queries([start_table_ingest(spark, SHIPMENTS, table, bronze)])
        return ingested(spark, bronze)

    first = [("S1", "a"), ("S1", "a"), ("S2", "a")]
    assert land_table(("a", ["S1", "S1", "S2"])) == first
    # The same file name, now with more in it.
    longer = [*first, ("S1", "b"), ("S3", "b")]
    assert land_table(("a", ["S1", "S1", "S2"]), ("b", ["S1", "S3"])) == sorted(longer)
    await_queries([start_table_ingest(spark, SHIPMENTS, table, bronze)])
    assert ingested(spark, bronze) == sorted(longer)
    # A file of which only a part had landed: its other rows count once, repeats too.
    grown = [*longer, ("S1", "a"), ("S4", "a")]
    assert land_table(("a", ["S4", "S1", "S1", "S1", "S2"]), ("b", ["S1", "S3"])) == sorted(grown)


def test_parts_added_and_compacted(spark, tmp_path):
    table, bronze = str(tmp_path / "shipments.parquet"), locations(str(tmp_path / "wh"))[0]

    def run_ingest():
        await_queries([start_table_ingest(spark, SHIPMENTS, table, bronze)])
        return ingested(spark, bronze)

    spark.createDataFrame(landed_rows(("a", ["S1", "S2"])), LANDED).write.parquet(table)
    assert len(run_ingest()) == 2
    added = spark.createDataFrame(landed_rows(("b", ["S3"])), LANDED).withColumn("tracking_no", F.lit("T"))
    added.write.mode("append").parquet(table)
    assert len(run_ingest()) == 3
    # Compaction: the same rows in new part files.
    copy = str(tmp_path / "copy")
    spark.read.option("mergeSchema", "true").parquet(table).write.parquet(copy)
    spark.read.parquet(copy).repartition(3).write.mode("overwrite").parquet(table)
    assert len(run_ingest()) == 3
    assert read_bronze(spark, SHIPMENTS, bronze).where("tracking_no = 'T'").count() == 1


def test_silver_batches_touch_only_their_own_keys(spark, tmp_path):
    table = str(tmp_path / "shipments.parquet")
    bronze, silver = locations(str(tmp_path / "wh"))

    def conform(*files):
        spark.createDataFrame(landed_rows(*files), LANDED).write.mode("append").parquet(table)
        await_queries([start_table_ingest(spark, SHIPMENTS, table, bronze)])
        query = start_conform(spark, SHIPMENTS, bronze, silver)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    many = [f"S{k}" for k in range(500)] + [None]
    assert conform(("a", many)).numRowsUpdated == 501
    state = conform(("b", ["S7", "S7", None, "N1"]))
    assert (state.numRowsUpdated, state.numRowsTotal) == (3, 502)
    # Only the key that no earlier batch held counts as new.
    metrics = spark.read.parquet(silver.metrics).where("batch = 1 and rule_name = 'valid_ids'").first()
    assert metrics["passed_rows"] + metrics["failed_rows"] == 1


def test_tasks_that_ingest_landing_tables_read_small_parts(spark, tmp_path):
    table, session = str(tmp_path / "shipments.parquet"), spark.newSession()
    spark.createDataFrame(landed_rows(("a", ["S1"])), LANDED).write.parquet(table)
    await_queries([start_table_ingest(session, SHIPMENTS, table, locations(str(tmp_path / "wh"))[0])])
    assert session.conf.get(READ_SIZE) == "16m"


def test_silver_batches_count_rules_while_they_write(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch may not fit into memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    table = str(tmp_path / "shipments.parquet")
    bronze, silver = locations(str(tmp_path / "wh"))
    for files in ([("a", ["S1", "S1", "S2", None])], [("b", ["S1", None])]):     # the second brings no new key
        spark.createDataFrame(landed_rows(*files), LANDED).write.mode("append").parquet(table)
        await_queries([start_table_ingest(spark, SHIPMENTS, table, bronze)])
        conform_stream(spark, SHIPMENTS, bronze, silver)
    rows = spark.read.parquet(silver.metrics).where("rule_name = 'valid_ids'").orderBy("batch").collect()
    assert [(r["batch"], r["passed_rows"] + r["failed_rows"]) for r in rows] == [(0, 3), (1, 0)]
