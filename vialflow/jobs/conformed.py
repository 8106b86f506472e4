"""Conformed-layer jobs over a folder of landing tables.

Each function takes ``(spark, source_dir)`` and returns the job's result as
a DataFrame over the whole landing tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators.conform import expectation_metrics as rule_metrics
from ..operators.conform import first_per_key
from ..plans.entities import ENTITIES, LANDED_FILE, LANDED_TS, SHIPMENTS
from ..plans.model import Layers


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """All landed shipments reduced to their first arrival per shipment_id,
    landed columns unchanged (deterministic and idempotent)."""
    landed = Layers(spark, source_dir).landing(SHIPMENTS.name)
    columns = SHIPMENTS.column_names + [LANDED_FILE, LANDED_TS]
    return first_per_key(landed.select(*columns), SHIPMENTS.keys, [LANDED_TS, LANDED_FILE])


def expectation_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of the nine row rules on deduplicated rows."""
    layers = Layers(spark, source_dir)
    parts = [rule_metrics(layers.first_arrivals(spec.name), spec)
             for spec in ENTITIES if spec.rules]
    return reduce(DataFrame.unionByName, parts)
