"""Named measures over the star schema.

Each measure is an aggregate evaluated under a grouping. Rates here are
unrounded fractions, NULL when the denominator is 0 (the monthly summaries
use rounded percentages instead). Counts are pre-aggregated on the fact's
own keys before any join, so a hot product or DC never funnels whole into
one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from .star import Additive, Relationship, Star, subsets

# The one-to-many relationships of the star: (one table, key, many table, foreign key).
RELATIONSHIPS = (
    Relationship("dim_date", "date_key", "fact_shipment", "ship_date_key", bounded=True),
    Relationship("dim_date", "date_key", "fact_adverse_event", "report_date_key", bounded=True),
    Relationship("dim_date", "date_key", "fact_inventory_snapshot", "snapshot_date_key",
                 bounded=True),
    Relationship("dim_site", "site_id", "fact_shipment", "site_id"),
    Relationship("dim_site", "site_id", "fact_adverse_event", "site_id"),
    Relationship("dim_distribution_center", "dc_id", "fact_shipment", "dc_id"),
    Relationship("dim_distribution_center", "dc_id", "fact_inventory_snapshot", "dc_id"),
    Relationship("dim_product", "product_id", "fact_batch_release", "product_id"),
    Relationship("dim_product", "product_id", "fact_inventory_snapshot", "product_id"),
    Relationship("fact_batch_release", "batch_id", "fact_shipment", "batch_id"),
    Relationship("fact_batch_release", "batch_id", "fact_adverse_event", "batch_id"),
)


def excursion_components() -> list[Additive]:
    return [Additive("shipments", lambda: F.count(F.lit(1))),
            Additive("excursions", lambda: F.count_if(F.col("temperature_excursion_flag")))]


def excursion_measures() -> dict:
    return {"shipments": lambda: F.col("shipments"),
            "excursions": lambda: F.col("excursions"),
            "excursion_rate": lambda: rules.fraction("excursions", "shipments")}


def star_slice(star: Star) -> DataFrame:
    """Excursion rate of shipments by product therapeutic area and ship year,
    reached through batches (two hops) and the calendar."""
    return star.slice("fact_shipment",
                      by=[("dim_product", "therapeutic_area"), ("dim_date", "year")],
                      components=excursion_components(), measures=excursion_measures())


def batch_release_rate(fact_batches: DataFrame) -> DataFrame:
    return fact_batches.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("is_released")).alias("released"),
    ).withColumn("release_rate", rules.fraction("released", "batches"))


def avg_days_to_release(fact_batches: DataFrame) -> DataFrame:
    return fact_batches.groupBy("product_id").agg(
        F.count("days_to_release").alias("released_with_date"),
        F.avg("days_to_release").alias("avg_days_to_release"))


def excursion_rate(fact_shipments: DataFrame) -> DataFrame:
    return fact_shipments.groupBy("dc_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("temperature_excursion_flag")).alias("excursions"),
    ).withColumn("excursion_rate", rules.fraction("excursions", "shipments"))


def on_time_shipments(fact_shipments: DataFrame) -> DataFrame:
    return fact_shipments.groupBy("dc_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(rules.is_on_time("transit_days")).alias("on_time_shipments"))


def event_counts_by_product(fact_events: DataFrame, fact_batches: DataFrame,
                            extra_keys: tuple = ()) -> DataFrame:
    """Event and SAE counts per product (through the event's batch) and any
    ``extra_keys`` columns; counted per batch first, then joined."""
    per_batch = fact_events.groupBy("batch_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_serious")).alias("sae_events"))
    batches = fact_batches.select("batch_id", "product_id")
    joined = per_batch.join(batches, "batch_id", "left")
    return joined.groupBy("product_id", *[F.col(k) for k in extra_keys]).agg(
        F.sum("events").alias("events"), F.sum("sae_events").alias("sae_events"))


def sae_rate(fact_events: DataFrame, fact_batches: DataFrame) -> DataFrame:
    counts = event_counts_by_product(fact_events, fact_batches)
    return counts.withColumn("sae_rate", rules.fraction("sae_events", "events"))


GRAINS = {"month": "month", "quarter": "quarter", "year": "year"}


def sae_rate_yoy(fact_events: DataFrame, fact_batches: DataFrame, grain: str = "month",
                 missing_prior_as_zero: bool = False) -> DataFrame:
    """SAE rate per product and period minus the rate of the same period a
    year earlier (a difference of fractions, not a ratio).

    ``grain`` is ``month``, ``quarter`` or ``year``; the period column keeps
    the name ``report_month`` and holds the period's first day. By default a
    product without events in the earlier period has no prior rate and no
    change: a missing period is never taken as zero. A self join on the shifted
    period, not ``lag``, so gaps in the months cannot pair the wrong periods.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    dated = fact_events.filter(F.col("report_date").isNotNull()).withColumn(
        "report_month", F.trunc("report_date", GRAINS[grain]))
    monthly = event_counts_by_product(dated, fact_batches, ("report_month",)).select(
        "product_id", "report_month", rules.fraction("sae_events", "events").alias("sae_rate"))
    prior = monthly.select(F.col("product_id").alias("_p"),
                           F.add_months("report_month", 12).alias("_m"),
                           F.col("sae_rate").alias("prior_sae_rate"))
    joined = monthly.join(prior, F.col("product_id").eqNullSafe(F.col("_p"))
                          & (F.col("report_month") == F.col("_m")), "left")
    prior_rate = F.col("prior_sae_rate")
    if missing_prior_as_zero:
        prior_rate = F.coalesce(prior_rate, F.lit(0.0))
    return joined.select("product_id", "report_month", "sae_rate",
                         prior_rate.alias("prior_sae_rate"),
                         (F.col("sae_rate") - prior_rate).alias("sae_rate_yoy"))


def inventory_below_reorder(fact_inventory: DataFrame, dim_dc: DataFrame) -> DataFrame:
    """Per DC region: the latest snapshot date of the region and the number of
    distinct DCs with any product below its reorder point on that date."""
    per_dc_day = fact_inventory.groupBy("dc_id", "snapshot_date").agg(
        F.max(F.coalesce(F.col("is_below_reorder"), F.lit(False))).alias("_below"))
    regions = dim_dc.select("dc_id", "region")
    with_region = per_dc_day.join(regions, "dc_id", "left")
    latest = with_region.groupBy("region").agg(
        F.max("snapshot_date").alias("latest_snapshot_date"))
    on_latest = with_region.join(
        latest.select(F.col("region").alias("_r"), F.col("latest_snapshot_date").alias("_d")),
        F.col("region").eqNullSafe(F.col("_r")) & (F.col("snapshot_date") == F.col("_d")),
        "inner")
    below = on_latest.filter(F.col("_below")).groupBy("_r").agg(
        F.count_distinct("dc_id").alias("dcs_below_reorder"))
    result = latest.join(below, F.col("region").eqNullSafe(F.col("_r")), "left")
    return result.select("region", "latest_snapshot_date",
                         F.coalesce(F.col("dcs_below_reorder"), F.lit(0)).cast("bigint")
                         .alias("dcs_below_reorder"))


# The attributes that dashboards group by, in reporting order.
ATTRIBUTES = {"area": ("dim_product", "therapeutic_area"), "country": ("dim_site", "country"),
              "region": ("dim_distribution_center", "region"), "year": ("dim_date", "year")}


def count_of(name: str, flag: str | Column | None = None) -> Additive:
    """A component that counts the fact's rows, or those with a true ``flag``."""
    return Additive(name, lambda: F.count("*") if flag is None else F.count_if(flag if isinstance(flag, Column) else F.col(flag)))


def cube_rows(df: DataFrame, measure: str, value: Column) -> DataFrame:
    """Rows of the cube from a slice, whose columns are named as in ``ATTRIBUTES``."""
    types = {"year": "int"}
    return df.select(F.lit(measure).alias("measure"), "grouped_by", *[
        (F.col(a) if a in df.columns else F.lit(None)).cast(types.get(a, "string")).alias(a) for a in ATTRIBUTES],
        value.cast("double").alias("value"))


def kpi_cube(star: Star) -> DataFrame:
    """The dashboard's measures under every combination of the attributes that reach
    their fact: ``measure``, ``grouped_by`` (the attributes grouped, joined by
    commas), the attributes' values and ``value``.

    Each fact is sliced once at the finest grain; the coarser groupings add up that
    small result.
    """
    def sliced(star: Star, fact: str, names: list[str], *components: Additive) -> DataFrame:
        by = [ATTRIBUTES[name] for name in names]
        finest = star.slice(fact, by, components, {c.name: lambda c=c: F.col(c.name) for c in components})
        renamed = finest.toDF(*names, *[c.name for c in components])
        return subsets(renamed, names).groupBy("grouped_by", *names).agg(*[F.sum(c.name).alias(c.name) for c in components])

    batches = sliced(star, "fact_batch_release", ["area"], count_of("n"), count_of("released", "is_released"),
                     Additive("days", lambda: F.coalesce(F.sum("days_to_release"), F.lit(0))),
                     Additive("dated", lambda: F.count("days_to_release")))
    shipments = sliced(star, "fact_shipment", list(ATTRIBUTES), count_of("n"), count_of("excursions", "temperature_excursion_flag"),
                       Additive("on_time", lambda: F.count_if(rules.is_on_time("transit_days"))))
    events_by = ["area", "country", "year"]
    sae_rate = rules.fraction("sae", "n")
    events = sliced(star, "fact_adverse_event", events_by, count_of("n"), count_of("sae", "is_serious"))
    earlier = sliced(star.year_earlier(), "fact_adverse_event", events_by, count_of("n"), count_of("sae", "is_serious"))
    earlier = earlier.where("year is not null").select(
        F.col("grouped_by").alias("_set"), *[F.col(a).alias(f"_{a}") for a in events_by], sae_rate.alias("earlier_rate"))
    same = reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in events_by], F.col("grouped_by") == F.col("_set"))
    yearly = events.where(F.col("grouped_by").endswith("year")).join(earlier, same, "left")
    stock_by = ["area", "region", "year"]
    below = star.latest_distinct("fact_inventory_snapshot", [ATTRIBUTES[a] for a in stock_by], "dc_id", "snapshot_date",
                                 "is_below_reorder", every_subset=True)
    below = below.withColumnRenamed("therapeutic_area", "area").withColumn(
        "grouped_by", F.replace("grouped_by", F.lit("therapeutic_area"), F.lit("area")))
    return reduce(DataFrame.union, [
        cube_rows(batches, "release_rate", rules.fraction("released", "n")),
        cube_rows(batches, "avg_days_to_release", rules.fraction("days", "dated")),
        cube_rows(shipments, "excursion_rate", rules.fraction("excursions", "n")),
        cube_rows(shipments, "on_time_shipments", F.col("on_time")),
        cube_rows(events, "sae_rate", sae_rate),
        cube_rows(yearly, "sae_rate_yoy", sae_rate - F.col("earlier_rate")),
        cube_rows(below, "dcs_below_reorder", F.col("flagged"))])
