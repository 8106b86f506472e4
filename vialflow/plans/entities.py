"""The seven landed entities of the supply-chain and safety domain.

Each spec declares what the pipeline needs to know about an entity: its
typed columns in file order, its key, the tag of the system it comes from
and the row rules applied when it is conformed. Everything downstream
(bronze, silver, checks, scans) is driven by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (BooleanType, DataType, DateType, IntegerType,
                               StringType, StructField, StructType,
                               TimestampType)

S, D, I, B = StringType(), DateType(), IntegerType(), BooleanType()

# Arrival columns carried by every landing table.
LANDED_FILE = "landed_file"
LANDED_TS = "landed_ts"
# Lineage columns added at bronze and audit columns added at silver.
INGESTED_TS = "_ingested_ts"
SOURCE_FILE = "_source_file"
SOURCE_SYSTEM = "_source_system"
VALID_FROM = "_valid_from"
WARNINGS = "_warnings"


@dataclass(frozen=True)
class Rule:
    """A named row rule. ``sql`` is a predicate over typed columns.

    A row passes only when the predicate is true; NULL counts as a failure.
    ``action`` is ``drop`` (remove failing rows) or ``warn`` (keep them and
    name the rule in ``_warnings``).
    """

    name: str
    sql: str
    action: str


@dataclass(frozen=True)
class EntitySpec:
    name: str                      # landing table / folder name
    columns: tuple[tuple[str, DataType], ...]
    keys: tuple[str, ...]
    source_system: str
    description: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def drop_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.action == "drop"]

    @property
    def warn_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.action == "warn"]

    def text_schema(self) -> StructType:
        """Source columns as landed text."""
        return StructType([StructField(c, StringType(), True) for c in self.column_names])

    def bronze_schema(self) -> StructType:
        return StructType(self.text_schema().fields + [
            StructField(INGESTED_TS, TimestampType(), True),
            StructField(SOURCE_FILE, StringType(), True)])


SITES = EntitySpec(
    name="clinical_trial_sites",
    columns=(("site_id", S), ("site_name", S), ("country", S), ("region", S),
             ("therapeutic_area", S), ("principal_investigator", S),
             ("activation_date", D), ("status", S)),
    keys=("site_id",),
    source_system="CTMS",
    description="Clinical trial sites from the trial management system",
)

PRODUCTS = EntitySpec(
    name="drug_products",
    columns=(("product_id", S), ("product_name", S), ("ndc_code", S), ("dosage_form", S),
             ("strength_mg", I), ("therapeutic_area", S), ("is_active", B)),
    keys=("product_id",),
    source_system="ERP",
    description="Drug products from the ERP product master",
)

DISTRIBUTION_CENTERS = EntitySpec(
    name="distribution_centers",
    columns=(("dc_id", S), ("dc_name", S), ("country", S), ("region", S),
             ("capacity_units", I)),
    keys=("dc_id",),
    source_system="WMS",
    description="Distribution centres from the warehouse management system",
)

# Row rules, as stated for the conformed layer: name, predicate, action.
BATCHES = EntitySpec(
    name="drug_batches",
    columns=(("batch_id", S), ("product_id", S), ("manufacture_date", D), ("expiry_date", D),
             ("batch_size_units", I), ("qc_status", S), ("qc_release_date", D)),
    keys=("batch_id",),
    source_system="MES",
    description="Manufactured drug batches with their QC decision",
    rules=(
        Rule("valid_batch_id", "batch_id IS NOT NULL", "drop"),
        Rule("valid_qc_status", "qc_status IN ('Released', 'Quarantined', 'Rejected')", "drop"),
        Rule("expiry_after_manufacture", "expiry_date > manufacture_date", "warn"),
    ),
)

SHIPMENTS = EntitySpec(
    name="shipments",
    columns=(("shipment_id", S), ("batch_id", S), ("dc_id", S), ("site_id", S),
             ("ship_date", D), ("received_date", D), ("quantity_units", I), ("carrier", S),
             ("temperature_excursion_flag", B), ("tracking_no", S)),
    keys=("shipment_id",),
    source_system="WMS",
    description="Shipments of released batches from distribution centres to trial sites",
    rules=(
        Rule("valid_ids", "shipment_id IS NOT NULL AND batch_id IS NOT NULL", "drop"),
        Rule("positive_quantity", "quantity_units > 0", "drop"),
        Rule("received_after_shipped", "received_date >= ship_date", "warn"),
    ),
)

ADVERSE_EVENTS = EntitySpec(
    name="adverse_events",
    columns=(("event_id", S), ("batch_id", S), ("site_id", S), ("report_date", D),
             ("severity", S), ("event_type", S), ("patient_age_band", S), ("patient_sex", S),
             ("reconciled_flag", B)),
    keys=("event_id",),
    source_system="SAFETY_DB",
    description="Adverse events reported from trial sites",
    rules=(
        Rule("valid_event_id", "event_id IS NOT NULL", "drop"),
        Rule("valid_severity", "severity IN ('Mild', 'Moderate', 'Severe', 'SAE')", "drop"),
    ),
)

INVENTORY = EntitySpec(
    name="inventory_snapshots",
    columns=(("snapshot_date", D), ("dc_id", S), ("product_id", S), ("on_hand_qty", I),
             ("reorder_point", I)),
    keys=("snapshot_date", "dc_id", "product_id"),
    source_system="WMS",
    description="Daily stock of each product at each distribution centre",
    rules=(
        Rule("non_negative_qty", "on_hand_qty >= 0", "drop"),
    ),
)

ENTITIES: tuple[EntitySpec, ...] = (SITES, PRODUCTS, DISTRIBUTION_CENTERS, BATCHES,
                                    SHIPMENTS, ADVERSE_EVENTS, INVENTORY)
BY_NAME = {spec.name: spec for spec in ENTITIES}

# Side inputs that are not conformed entities.
GROUP_MEMBERS = "group_members"
REGISTRY_RECORDS = "registry_records"


def entity(name: str) -> EntitySpec:
    try:
        return BY_NAME[name]
    except KeyError:
        raise KeyError(f"unknown entity {name!r}; known: {sorted(BY_NAME)}") from None
