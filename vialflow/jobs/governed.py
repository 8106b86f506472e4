"""Governance jobs: per-viewer views, tags and governed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import governance
from ..operators.governance import (ADMIN_GROUP, DEFAULT_TAGS, column_mask,
                                    governed_views as apply_policies,
                                    is_member, list_tags, row_filter,
                                    serve_to_viewer, tag_columns)
from ..plans.model import Layers
from ..plans.publish import export_tables
from ..session import scratch_path
from .analytics import DEFAULT_VIEWER
from .publishing import gold_tables, refuse_overlap


def column_mask_view(spark: SparkSession, source_dir: str,
                     viewer: str = DEFAULT_VIEWER) -> DataFrame:
    """The site dimension as ``viewer`` sees it: investigator shown to admins,
    ``REDACTED`` to everyone else."""
    layers = Layers(spark, source_dir)
    masked = column_mask(layers.dim_site(), is_member(layers.group_members(), viewer, ADMIN_GROUP))
    return serve_to_viewer(masked, "dim_site", viewer)


def row_filter_view(spark: SparkSession, source_dir: str,
                    viewer: str = DEFAULT_VIEWER) -> DataFrame:
    """The adverse event fact as ``viewer`` sees it: SAE rows only for admins."""
    layers = Layers(spark, source_dir)
    visible = row_filter(layers.fact_adverse_event(),
                         is_member(layers.group_members(), viewer, ADMIN_GROUP))
    return serve_to_viewer(visible, "fact_adverse_event", viewer)


def tagged_tables(layers: Layers) -> dict[str, DataFrame]:
    """The gold tables that carry classification tags, tags attached."""
    names = sorted({t.table_name for t in DEFAULT_TAGS})
    return {n: tag_columns(layers.gold_table(n), n) for n in names}


def column_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags of the sensitive gold columns, read back from the columns' metadata
    after the tagged tables are written and read again."""
    layers = Layers(spark, source_dir)
    root = scratch_path(spark, "tagged")
    tagged = tagged_tables(layers)
    for name, df in tagged.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    readback = {name: spark.read.parquet(f"{root}/{name}") for name in tagged}
    return list_tags(spark, readback)


def governed_views(spark: SparkSession, source_dir: str,
                   viewer: str = DEFAULT_VIEWER) -> DataFrame:
    """Apply the mask, the row filter and the four tags for ``viewer`` and
    report the outcome of each policy."""
    layers = Layers(spark, source_dir)
    member = is_member(layers.group_members(), viewer, ADMIN_GROUP)
    return apply_policies(spark, layers.dim_site(), layers.fact_adverse_event(), viewer, member,
                          extra_tagged={"fact_batch_release": layers.fact_batch_release()})


def governed_export(spark: SparkSession, source_dir: str,
                    viewer: str = DEFAULT_VIEWER, root: str | None = None) -> DataFrame:
    """Export the 11 gold tables as ``viewer`` may see them to ``<root>/<table>``
    (a new folder under the shared checkpoint root by default): the site mask
    and the event row filter are applied before writing."""
    layers = Layers(spark, source_dir)
    member = is_member(layers.group_members(), viewer, ADMIN_GROUP)
    root = root or scratch_path(spark, "governed-export")
    refuse_overlap(layers, root)
    tables = gold_tables(layers)
    tables["dim_site"] = column_mask(tables["dim_site"], member)
    tables["fact_adverse_event"] = row_filter(tables["fact_adverse_event"], member)
    return export_tables(spark, tables, root)


def access_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every user sees of the masked investigators and the restricted events."""
    layers = Layers(spark, source_dir)
    return governance.access_review(layers.group_members(), layers.dim_site(), layers.fact_adverse_event())
