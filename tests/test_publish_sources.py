"""Round trips of every sink: landing CSV, exports, external tables, views,
and the raw and typed scans of landed folders."""

import os
import shutil

import pytest

from compare import normalize
from vialflow.jobs import governed, publishing
from vialflow.plans import publish
from vialflow.plans.entities import BY_NAME


def multiset(df):
    return normalize(tuple(r) for r in df.collect())


def test_export_round_trip_register_and_views(spark, sf_small, tmp_path):
    root = str(tmp_path / "export")
    counts = {r["table_name"]: r["row_count"]
              for r in publishing.export_tables(spark, sf_small, root).collect()}
    assert len(counts) == 11 and counts["dim_date"] == 1461
    from vialflow.plans.model import Layers
    layers = Layers(spark, sf_small)
    for name in ("fact_shipment", "gold_safety_signal_summary", "dim_site"):
        source = layers.gold_table(name)
        copy = spark.read.parquet(f"{root}/{name}")
        assert copy.schema.simpleString() == source.schema.simpleString()
        assert multiset(copy) == multiset(source)
    registered = {r["table_name"]: r["row_count"] for r in publish.register_external_tables(
        spark, root, list(counts), "test_export").collect()}
    assert registered == counts
    spark.sql("DROP TABLE test_export.fact_shipment")
    assert os.path.isdir(f"{root}/fact_shipment")
    views = {r["view_name"]: r["row_count"] for r in publish.serving_views(
        spark, root, list(counts)).collect()}
    assert views == counts


def test_export_skips_empty_root_and_refuses_overlap(spark, sf_small, tmp_path):
    # A copy, so that a missing refusal can't write next to the real tables.
    source = str(tmp_path / "tables")
    os.mkdir(source)
    for name in (*BY_NAME, "group_members"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{source}/{name}.parquet")
    before = sorted(os.listdir(source))
    assert publishing.export_tables(spark, source, "").count() == 0
    for export in (publishing.export_tables, lambda *args: governed.governed_export(*args[:2], root=args[2])):
        with pytest.raises(publish.ExportTargetError):
            export(spark, source, source)
    assert sorted(os.listdir(source)) == before


def test_registered_table_over_partition_folders_reads_every_row(spark, tmp_path):
    root = str(tmp_path / "per_batch")
    for batch, ids in ((0, ["a", "b"]), (1, ["c"])):
        spark.createDataFrame([(i,) for i in ids], "key string").write.parquet(
            f"{root}/batch={batch}")
    name = publish.register_table(spark, "per_batch_rows", root, "Rows written per batch",
                                  {"quality": "silver"}, schema="test_registry")
    rows = sorted((r["key"], r["batch"]) for r in spark.table(name).collect())
    assert rows == [("a", 0), ("b", 0), ("c", 1)]


def test_the_data_dictionary_checks_the_tables_it_stored(spark, sf_small, monkeypatch):
    checked = {}
    run = publishing.run_suite

    def watched(layers, log_path, run_ts=None, tables=None):
        checked.update(tables or {})
        return run(layers, log_path, run_ts, tables)

    monkeypatch.setattr(publishing, "run_suite", watched)
    publishing.gold_data_dictionary(spark, sf_small)
    assert all("/gold-" in file for file in checked["fact_shipment"].inputFiles())
