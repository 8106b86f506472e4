"""Per-viewer policies: a column mask, a row filter and column tags.

Policies are applied as projections and filters in per-viewer views (and
before writing governed copies). Membership is an exact lookup of the viewer
and group in a membership table: case and blanks count, as they would for
an identity service. Views do not stop anyone who reads the files directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, StringType, StructField,
                               StructType)

ADMIN_GROUP = "admins"
MASKED_VALUE = "REDACTED"
SERIOUS_SEVERITY = "SAE"


class PolicyError(RuntimeError):
    """A mask or row filter could not be applied."""


@dataclass(frozen=True)
class ColumnTag:
    table_name: str
    column_name: str
    tag_key: str
    tag_value: str


# Classification labels on sensitive gold columns: table, column, key, value.
DEFAULT_TAGS = (
    ColumnTag("dim_site", "principal_investigator", "sensitivity", "confidential"),
    ColumnTag("fact_adverse_event", "severity", "sensitivity", "safety_signal"),
    ColumnTag("fact_adverse_event", "patient_age_band", "sensitivity",
              "deidentified_phi_adjacent"),
    ColumnTag("fact_batch_release", "qc_status", "domain", "gxp_quality"),
)

TAG_METADATA_KEY = "tags"


def is_member(group_members: DataFrame, viewer: str, group: str = ADMIN_GROUP) -> bool:
    """Whether ``viewer`` belongs to ``group`` (exact match of both names).

    Evaluated once per request as a single scalar, like an identity lookup;
    only a boolean comes back to the driver.
    """
    hit = group_members.filter((F.col("user_name") == F.lit(viewer))
                               & (F.col("group_name") == F.lit(group)))
    return bool(hit.agg(F.count(F.lit(1)) > 0).first()[0])


def _require(df: DataFrame, column: str, policy: str) -> None:
    if column not in df.columns:
        raise PolicyError(f"{policy} cannot apply: column {column!r} is missing")


MASK_FUNCTION = "shown_to_member"
FILTER_FUNCTION = "row_shown_to_member"


def register_policies(spark: SparkSession) -> None:
    """Make both policies callable from SQL in this session, given a value and whether
    the viewer is a member. An unknown membership counts as none."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {MASK_FUNCTION}(value STRING, member BOOLEAN, masked STRING DEFAULT '{MASKED_VALUE}')
                  RETURNS STRING RETURN CASE WHEN member THEN value ELSE masked END""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {FILTER_FUNCTION}(value STRING, member BOOLEAN, hidden STRING DEFAULT '{SERIOUS_SEVERITY}')
                  RETURNS BOOLEAN RETURN coalesce(member, false) OR coalesce(value <> hidden, false)""")


def access_review(members: DataFrame, dim_site: DataFrame, fact_adverse_event: DataFrame) -> DataFrame:
    """What every user of ``members`` (``user_name``, ``group_name``) sees of the masked
    investigators and the restricted events: one row per user and table.

    Each table is counted once for members and once for others, and the users take
    the counts of their kind, so a table is read once however many users there are.
    """
    spark = members.sparkSession
    register_policies(spark)

    def views(table: DataFrame, name: str, visible: str, masked: str) -> DataFrame:
        """``visible`` and ``masked`` are SQL conditions over ``{member}``."""
        counts = table.agg(F.count("*").alias("n"), *[
            F.count_if(F.expr(rule.format(member=member))).alias(f"{kind}_{member}")
            for member in ("true", "false") for kind, rule in (("visible", visible), ("masked", masked))])
        return counts.select("n", F.inline(F.array(*[
            F.struct(F.lit(member == "true").alias("for_admins"), F.col(f"visible_{member}").alias("visible_rows"),
                     F.col(f"masked_{member}").alias("masked_values")) for member in ("true", "false")]))).select(
            F.lit(name).alias("table_name"), "for_admins", "visible_rows",
            (F.col("n") - F.col("visible_rows")).alias("hidden_rows"), "masked_values")

    # A mask replaces a value if it shows something else in place of a marker.
    tables = views(dim_site, "dim_site", "true", f"{MASK_FUNCTION}('shown', {{member}}) <> 'shown'").union(
        views(fact_adverse_event, "fact_adverse_event", f"{FILTER_FUNCTION}(severity, {{member}})", "false"))
    users = (members.groupBy("user_name").agg(F.array_sort(F.collect_set("group_name")).alias("groups"))
             .withColumn("is_admin", F.array_contains("groups", ADMIN_GROUP)))
    return users.join(F.broadcast(tables), F.col("is_admin") == F.col("for_admins")).select(     # four rows
        "user_name", "table_name", "groups", "is_admin", "visible_rows", "hidden_rows", "masked_values")


def column_mask(df: DataFrame, member: bool, column: str = "principal_investigator",
                masked_value: str = MASKED_VALUE) -> DataFrame:
    """Show ``column`` to members and ``masked_value`` to everyone else, also
    where the stored value is NULL. Other columns are unchanged."""
    _require(df, column, "mask")
    register_policies(df.sparkSession)
    shown = F.call_function(MASK_FUNCTION, F.col(column), F.lit(member), F.lit(masked_value))
    return df.select(*[shown.alias(c) if c == column else F.col(c) for c in df.columns])


def row_filter(df: DataFrame, member: bool, column: str = "severity",
               hidden_value: str = SERIOUS_SEVERITY) -> DataFrame:
    """Members see every row; others only rows whose ``column`` is not NULL and
    not ``hidden_value`` (case-sensitive)."""
    _require(df, column, "row filter")
    register_policies(df.sparkSession)
    return df.filter(F.call_function(FILTER_FUNCTION, F.col(column), F.lit(member), F.lit(hidden_value)))


def viewer_view(table_name: str, viewer: str) -> str:
    """Name of the view that serves ``table_name`` to ``viewer``. Characters
    that names can't hold are written as their code points, so no two viewers
    ever share a view (upper case too, since names ignore case)."""
    own = "".join(c if c in "abcdefghijklmnopqrstuvwxyz0123456789" else f"_{ord(c):x}_" for c in viewer)
    return f"{table_name}_for_{own}"


def serve_to_viewer(df: DataFrame, table_name: str, viewer: str) -> DataFrame:
    """Create or replace the viewer's own view of a table and read it."""
    name = viewer_view(table_name, viewer)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def tag_columns(df: DataFrame, table_name: str,
                tags: Sequence[ColumnTag] = DEFAULT_TAGS) -> DataFrame:
    """Attach the tags of ``table_name`` to its columns' metadata; the labels
    travel with the schema through Parquet writes and reads."""
    mine: dict[str, dict[str, str]] = {}
    for tag in tags:
        if tag.table_name == table_name:
            if tag.column_name not in df.columns:
                raise PolicyError(f"tag cannot apply: {table_name}.{tag.column_name} is missing")
            mine.setdefault(tag.column_name, {})[tag.tag_key] = tag.tag_value
    for column, labels in mine.items():
        meta = dict(df.schema[column].metadata)
        merged = dict(meta.get(TAG_METADATA_KEY, {}))
        merged.update(labels)
        meta[TAG_METADATA_KEY] = merged
        df = df.withMetadata(column, meta)
    return df


TAG_SCHEMA = StructType([StructField("table_name", StringType(), False),
                         StructField("column_name", StringType(), False),
                         StructField("tag_key", StringType(), False),
                         StructField("tag_value", StringType(), False)])


def list_tags(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Tags found in the schemas of ``tables`` as rows (schema metadata only)."""
    rows = []
    for table_name, df in tables.items():
        for field in df.schema.fields:
            for key, value in sorted(field.metadata.get(TAG_METADATA_KEY, {}).items()):
                rows.append((table_name, field.name, key, value))
    return spark.createDataFrame(rows, TAG_SCHEMA)


OUTCOME_SCHEMA = StructType([StructField("policy", StringType(), False),
                             StructField("table_name", StringType(), False),
                             StructField("column_name", StringType(), False),
                             StructField("applied", BooleanType(), False)])


def governed_views(spark: SparkSession, dim_site: DataFrame, fact_adverse_event: DataFrame,
                   viewer: str, member: bool, extra_tagged: dict[str, DataFrame] | None = None,
                   tags: Sequence[ColumnTag] = DEFAULT_TAGS) -> DataFrame:
    """Create the viewer's own views of the site dimension (masked), the event
    fact (row-filtered) and the other tagged tables, attach the tags to them,
    and report each policy's outcome.

    A mask or filter that cannot apply raises; a tag that cannot apply is
    reported with ``applied`` false.
    """
    masked = column_mask(dim_site, member)
    filtered = row_filter(fact_adverse_event, member)
    tables = {"dim_site": masked, "fact_adverse_event": filtered}
    tables.update(extra_tagged or {})
    outcomes = [("mask", "dim_site", "principal_investigator", True),
                ("row_filter", "fact_adverse_event", "severity", True)]
    for tag in tags:
        target = tables.get(tag.table_name)
        try:
            if target is None:
                raise PolicyError(f"no table {tag.table_name}")
            tables[tag.table_name] = tag_columns(target, tag.table_name, [tag])
            outcomes.append(("tag", tag.table_name, tag.column_name, True))
        except PolicyError:
            outcomes.append(("tag", tag.table_name, tag.column_name, False))
    for table_name, table in tables.items():
        serve_to_viewer(table, table_name, viewer)
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
