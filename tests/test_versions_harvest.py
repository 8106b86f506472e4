"""Versioned exports, repeated harvests and policies called from SQL."""

import pytest
from pyspark.sql import functions as F

from vialflow.operators import governance
from vialflow.plans import versions


def test_readers_keep_the_last_complete_version(spark, tmp_path):
    root = str(tmp_path / "export")
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    assert versions.publish_version(spark, {"a": a, "b": a}, root) == 1
    broken = a.withColumn("k", F.raise_error(F.lit("this write fails")).cast("int"))
    with pytest.raises(Exception, match="this write fails"):
        versions.publish_version(spark, {"a": a.limit(1), "b": broken}, root)
    assert {n: df.count() for n, df in versions.read_version(spark, root).items()} == {"a": 3, "b": 3}
    changed = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "k int, v string")
    assert versions.publish_version(spark, {"a": changed, "b": a}, root) == 2
    assert versions.read_version(spark, root)["a"].where("k = 3").count() == 1
    assert versions.read_version(spark, root, 1)["a"].count() == 3
    found = {(r["version"], r["table_name"]): tuple(r)[2:] for r in versions.version_changes(spark, root).collect()}
    assert found == {(1, "a"): (3, 3, 0, False), (1, "b"): (3, 3, 0, False),
                     (2, "a"): (3, 1, 1, True), (2, "b"): (3, 0, 0, True)}


def test_both_versions_share_one_deduplication(spark, sf_small, monkeypatch):
    from vialflow.jobs.history import versioned_export
    from vialflow.plans import model
    built = []
    build = model.silver_from_bronze
    monkeypatch.setattr(model, "silver_from_bronze", lambda bronze, spec: built.append(spec.name) or build(bronze, spec))
    versioned_export(spark, sf_small)
    assert len(built) == len(set(built)) == 7


def test_rows_differ_if_a_value_moves_to_another_column(spark):
    before, now = (spark.createDataFrame(rows, "a string, b string") for rows in ([("x", None)] * 3, [(None, "x"), ("x", None)]))
    assert tuple(versions.compare_tables(before, now).first()) == (2, 1, 2)


def test_versions_differ_by_what_an_exact_comparison_finds(spark, sf_small, tmp_path):
    from vialflow.jobs.history import versioned_export
    root = str(tmp_path / "export")
    rows = [r for r in versioned_export(spark, sf_small, root).collect() if r["version"] == 2]
    before, now = versions.read_version(spark, root, 1), versions.read_version(spark, root)
    assert len(rows) == 11
    for r in rows:
        name = r["table_name"]
        assert r["row_count"] == now[name].count() == before[name].count() + r["rows_added"] - r["rows_removed"]
        assert r["rows_added"] == now[name].exceptAll(before[name]).count()


def test_policies_can_be_called_from_sql(spark):
    governance.register_policies(spark)
    row = spark.sql("""SELECT shown_to_member('PI-1', true), shown_to_member('PI-1', false), shown_to_member(NULL, NULL),
        row_shown_to_member('SAE', true), row_shown_to_member('SAE', false), row_shown_to_member('Mild', NULL),
        row_shown_to_member(NULL, false)""").first()
    assert tuple(row) == ("PI-1", "REDACTED", "REDACTED", True, False, True, False)
