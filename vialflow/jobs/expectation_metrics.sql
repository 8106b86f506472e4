-- Reference result of expectation_metrics: rule pass/fail counts on deduplicated typed rows.
WITH first_drug_batches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id
      ORDER BY landed_ts, landed_file, batch_id NULLS FIRST, product_id NULLS FIRST, manufacture_date NULLS FIRST, expiry_date NULLS FIRST, batch_size_units NULLS FIRST, qc_status NULLS FIRST, qc_release_date NULLS FIRST) AS rn
    FROM drug_batches) WHERE rn = 1
),
typed_drug_batches AS (
  SELECT batch_id,
    product_id,
    CASE WHEN regexp_full_match(trim(manufacture_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(manufacture_date) AS DATE) END AS manufacture_date,
    CASE WHEN regexp_full_match(trim(expiry_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(expiry_date) AS DATE) END AS expiry_date,
    CASE WHEN regexp_full_match(trim(batch_size_units), '-?[0-9]+') THEN try_cast(trim(batch_size_units) AS INTEGER) END AS batch_size_units,
    qc_status,
    CASE WHEN regexp_full_match(trim(qc_release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(qc_release_date) AS DATE) END AS qc_release_date,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_drug_batches
),
first_shipments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id
      ORDER BY landed_ts, landed_file, shipment_id NULLS FIRST, batch_id NULLS FIRST, dc_id NULLS FIRST, site_id NULLS FIRST, ship_date NULLS FIRST, received_date NULLS FIRST, quantity_units NULLS FIRST, carrier NULLS FIRST, temperature_excursion_flag NULLS FIRST, tracking_no NULLS FIRST) AS rn
    FROM shipments) WHERE rn = 1
),
typed_shipments AS (
  SELECT shipment_id,
    batch_id,
    dc_id,
    site_id,
    CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(ship_date) AS DATE) END AS ship_date,
    CASE WHEN regexp_full_match(trim(received_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(received_date) AS DATE) END AS received_date,
    CASE WHEN regexp_full_match(trim(quantity_units), '-?[0-9]+') THEN try_cast(trim(quantity_units) AS INTEGER) END AS quantity_units,
    carrier,
    CASE lower(trim(temperature_excursion_flag)) WHEN 'true' THEN true WHEN 'false' THEN false END AS temperature_excursion_flag,
    tracking_no,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_shipments
),
first_adverse_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
      ORDER BY landed_ts, landed_file, event_id NULLS FIRST, batch_id NULLS FIRST, site_id NULLS FIRST, report_date NULLS FIRST, severity NULLS FIRST, event_type NULLS FIRST, patient_age_band NULLS FIRST, patient_sex NULLS FIRST, reconciled_flag NULLS FIRST) AS rn
    FROM adverse_events) WHERE rn = 1
),
typed_adverse_events AS (
  SELECT event_id,
    batch_id,
    site_id,
    CASE WHEN regexp_full_match(trim(report_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(report_date) AS DATE) END AS report_date,
    severity,
    event_type,
    patient_age_band,
    patient_sex,
    CASE lower(trim(reconciled_flag)) WHEN 'true' THEN true WHEN 'false' THEN false END AS reconciled_flag,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_adverse_events
),
first_inventory_snapshots AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, dc_id, product_id
      ORDER BY landed_ts, landed_file, snapshot_date NULLS FIRST, dc_id NULLS FIRST, product_id NULLS FIRST, on_hand_qty NULLS FIRST, reorder_point NULLS FIRST) AS rn
    FROM inventory_snapshots) WHERE rn = 1
),
typed_inventory_snapshots AS (
  SELECT CASE WHEN regexp_full_match(trim(snapshot_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(snapshot_date) AS DATE) END AS snapshot_date,
    dc_id,
    product_id,
    CASE WHEN regexp_full_match(trim(on_hand_qty), '-?[0-9]+') THEN try_cast(trim(on_hand_qty) AS INTEGER) END AS on_hand_qty,
    CASE WHEN regexp_full_match(trim(reorder_point), '-?[0-9]+') THEN try_cast(trim(reorder_point) AS INTEGER) END AS reorder_point,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_inventory_snapshots
)
SELECT 'drug_batches' AS table_name, 'valid_batch_id' AS rule_name, 'drop' AS action,
  count(*) FILTER (WHERE coalesce(batch_id IS NOT NULL, false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(batch_id IS NOT NULL, false)) AS failed_rows
FROM typed_drug_batches
UNION ALL
SELECT 'drug_batches' AS table_name, 'valid_qc_status' AS rule_name, 'drop' AS action,
  count(*) FILTER (WHERE coalesce(qc_status IN ('Released', 'Quarantined', 'Rejected'), false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(qc_status IN ('Released', 'Quarantined', 'Rejected'), false)) AS failed_rows
FROM typed_drug_batches
UNION ALL
SELECT 'drug_batches' AS table_name, 'expiry_after_manufacture' AS rule_name, 'warn' AS action,
  count(*) FILTER (WHERE coalesce(expiry_date > manufacture_date, false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(expiry_date > manufacture_date, false)) AS failed_rows
FROM typed_drug_batches
UNION ALL
SELECT 'shipments' AS table_name, 'valid_ids' AS rule_name, 'drop' AS action,
  count(*) FILTER (WHERE coalesce(shipment_id IS NOT NULL AND batch_id IS NOT NULL, false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(shipment_id IS NOT NULL AND batch_id IS NOT NULL, false)) AS failed_rows
FROM typed_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'positive_quantity' AS rule_name, 'drop' AS action,
  count(*) FILTER (WHERE coalesce(quantity_units > 0, false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(quantity_units > 0, false)) AS failed_rows
FROM typed_shipments
UNION ALL
SELECT 'shipments' AS table_name, 'received_after_shipped' AS rule_name, 'warn' AS action,
  count(*) FILTER (WHERE coalesce(received_date >= ship_date, false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(received_date >= ship_date, false)) AS failed_rows
FROM typed_shipments
UNION ALL
SELECT 'adverse_events' AS table_name, 'valid_event_id' AS rule_name, 'drop' AS action,
  count(*) FILTER (WHERE coalesce(event_id IS NOT NULL, false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(event_id IS NOT NULL, false)) AS failed_rows
FROM typed_adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, 'valid_severity' AS rule_name, 'drop' AS action,
  count(*) FILTER (WHERE coalesce(severity IN ('Mild', 'Moderate', 'Severe', 'SAE'), false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(severity IN ('Mild', 'Moderate', 'Severe', 'SAE'), false)) AS failed_rows
FROM typed_adverse_events
UNION ALL
SELECT 'inventory_snapshots' AS table_name, 'non_negative_qty' AS rule_name, 'drop' AS action,
  count(*) FILTER (WHERE coalesce(on_hand_qty >= 0, false)) AS passed_rows,
  count(*) FILTER (WHERE NOT coalesce(on_hand_qty >= 0, false)) AS failed_rows
FROM typed_inventory_snapshots
