"""Tracing across sources: batches to the sites that received them, and trial
sites to the public registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_sites(shipments: DataFrame, events: DataFrame, batches: DataFrame) -> DataFrame:
    """Shipments and adverse events per batch and site, with the batch's product
    and QC status. NULL ids form pairs of their own and match no batch.

    Both facts are added up together, so no join can lose or repeat a row.
    """
    none = F.lit(0).cast("bigint")
    pair = ["batch_id", "site_id"]
    shipped = shipments.select(*pair, F.lit(1).alias("shipments"), F.col("quantity_units").alias("units_shipped"),
                               F.col("temperature_excursion_flag").cast("int").alias("excursions"),
                               none.alias("events"), none.alias("sae_events"))
    reported = events.select(*pair, none.alias("shipments"), none.alias("units_shipped"), none.alias("excursions"),
                             F.lit(1).alias("events"), F.col("is_serious").cast("int").alias("sae_events"))
    counts = ["shipments", "units_shipped", "excursions", "events", "sae_events"]
    pairs = shipped.unionByName(reported).groupBy(*pair).agg(
        *[F.coalesce(F.sum(c), none).alias(c) for c in counts])
    return (pairs.join(batches.select("batch_id", "product_id", "qc_status"), "batch_id", "left")
            .select(*pair, "product_id", "qc_status", *counts))


def parsed_records(lines: DataFrame) -> DataFrame:
    """``lines`` (``doc``) with ``record``: the line's JSON object, or NULL if the
    line isn't exactly one object with a text as ``registry_id``."""
    # In brackets, text behind the object is an error or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), "doc", F.lit("]")))
    whole = F.try_variant_get(listed, "$[1]", "variant").isNull() & F.col("doc").rlike(r"^\s*\{")
    record = F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))
    named = (kind_of(record, "$.registry_id") == "STRING") & (text_of(record, "$.registry_id") != "")
    return lines.withColumn("record", F.when(named, record))


def kind_of(record: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(record, path, "variant"))


def text_of(record: Column, path: str) -> Column:
    return F.try_variant_get(record, path, "string")


def texts_of(record: Column, path: str) -> Column:
    """The texts of a list; other elements are left out."""
    items = F.try_variant_get(record, path, "array<variant>")
    return F.transform(F.filter(items, lambda v: F.schema_of_variant(v) == "STRING"),
                       lambda v: F.try_variant_get(v, "$", "string"))


def latest_records(parsed: DataFrame) -> DataFrame:
    """The record that stays of each ``registry_id``: greatest version, then the
    one that landed last."""
    record = F.col("record")
    version = F.when(kind_of(record, "$.version") == "BIGINT", F.try_variant_get(record, "$.version", "bigint"))
    rank = F.struct(version.alias("version"), "landed_ts", "landed_file", "doc",
                    texts_of(record, "$.site_ids").alias("site_ids"),
                    texts_of(record, "$.conditions").alias("conditions"),
                    F.when(kind_of(record, "$.overall_status") == "STRING",
                           text_of(record, "$.overall_status")).alias("status"))
    return (parsed.where("record is not null").groupBy(text_of(record, "$.registry_id").alias("registry_id"))
            .agg(F.max(rank).alias("last")).select("registry_id", "last.site_ids", "last.conditions", "last.status"))


def registry_sites(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Registered trials per site, for the sites of the site dimension and those
    that only the registry names."""
    known = sites.where("site_id is not null").select("site_id", "site_name", "therapeutic_area")
    named = records.select(F.explode(F.array_distinct("site_ids")).alias("site_id"), "conditions", "status")
    # Counted before the full join, so a site named by many trials is one row there.
    trials = (named.join(known.select("site_id", "therapeutic_area"), "site_id", "left").groupBy("site_id").agg(
        F.count("*").alias("trials"), F.count_if(F.col("status") == "Recruiting").alias("recruiting_trials"),
        F.count_if(F.array_contains("conditions", F.col("therapeutic_area"))).alias("area_trials")))
    return (known.withColumn("in_site_master", F.lit(True)).join(trials, "site_id", "full")
            .select("site_id", "site_name", F.coalesce("in_site_master", F.lit(False)).alias("in_site_master"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("trials", "recruiting_trials", "area_trials")]))
