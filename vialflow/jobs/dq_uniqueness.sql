-- Reference result of dq_uniqueness.
WITH first_shipments AS (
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
silver_shipments AS (
  SELECT shipment_id, batch_id, dc_id, site_id, ship_date, received_date, quantity_units, carrier, temperature_excursion_flag, tracking_no, _ingested_ts, _source_file,
    'WMS' AS _source_system, _ingested_ts AS _valid_from,
    CASE WHEN coalesce(received_date >= ship_date, false) THEN []::VARCHAR[] ELSE ['received_after_shipped'] END AS _warnings
  FROM typed_shipments
  WHERE coalesce(shipment_id IS NOT NULL AND batch_id IS NOT NULL, false) AND coalesce(quantity_units > 0, false)
),
fact_shipment AS (
  SELECT shipment_id, batch_id, dc_id, site_id, ship_date, received_date,
    CAST(year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date) AS INTEGER) AS ship_date_key,
    quantity_units, carrier, temperature_excursion_flag,
    CAST(received_date - ship_date AS INTEGER) AS transit_days
  FROM silver_shipments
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
silver_adverse_events AS (
  SELECT event_id, batch_id, site_id, report_date, severity, event_type, patient_age_band, patient_sex, reconciled_flag, _ingested_ts, _source_file,
    'SAFETY_DB' AS _source_system, _ingested_ts AS _valid_from
  FROM typed_adverse_events
  WHERE coalesce(event_id IS NOT NULL, false) AND coalesce(severity IN ('Mild', 'Moderate', 'Severe', 'SAE'), false)
),
fact_adverse_event AS (
  SELECT event_id, batch_id, site_id, report_date,
    CAST(year(report_date) * 10000 + month(report_date) * 100 + day(report_date) AS INTEGER) AS report_date_key,
    severity, event_type, patient_age_band, patient_sex, reconciled_flag,
    severity = 'SAE' AS is_serious
  FROM silver_adverse_events
),
first_drug_batches AS (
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
silver_drug_batches AS (
  SELECT batch_id, product_id, manufacture_date, expiry_date, batch_size_units, qc_status, qc_release_date, _ingested_ts, _source_file,
    'MES' AS _source_system, _ingested_ts AS _valid_from,
    CASE WHEN coalesce(expiry_date > manufacture_date, false) THEN []::VARCHAR[] ELSE ['expiry_after_manufacture'] END AS _warnings
  FROM typed_drug_batches
  WHERE coalesce(batch_id IS NOT NULL, false) AND coalesce(qc_status IN ('Released', 'Quarantined', 'Rejected'), false)
),
fact_batch_release AS (
  SELECT batch_id, product_id, manufacture_date, expiry_date, batch_size_units, qc_status,
    qc_status = 'Released' AS is_released, qc_status = 'Rejected' AS is_rejected,
    CAST(qc_release_date - manufacture_date AS INTEGER) AS days_to_release
  FROM silver_drug_batches
),
first_clinical_trial_sites AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id
      ORDER BY landed_ts, landed_file, site_id NULLS FIRST, site_name NULLS FIRST, country NULLS FIRST, region NULLS FIRST, therapeutic_area NULLS FIRST, principal_investigator NULLS FIRST, activation_date NULLS FIRST, status NULLS FIRST) AS rn
    FROM clinical_trial_sites) WHERE rn = 1
),
typed_clinical_trial_sites AS (
  SELECT site_id,
    site_name,
    country,
    region,
    therapeutic_area,
    principal_investigator,
    CASE WHEN regexp_full_match(trim(activation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(activation_date) AS DATE) END AS activation_date,
    status,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_clinical_trial_sites
),
silver_clinical_trial_sites AS (
  SELECT site_id, site_name, country, region, therapeutic_area, principal_investigator, activation_date, status, _ingested_ts, _source_file,
    'CTMS' AS _source_system, _ingested_ts AS _valid_from
  FROM typed_clinical_trial_sites
  WHERE true
),
dim_site AS (
  SELECT site_id, site_name, country, region, therapeutic_area, principal_investigator, activation_date, status
  FROM silver_clinical_trial_sites
),
first_drug_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY landed_ts, landed_file, product_id NULLS FIRST, product_name NULLS FIRST, ndc_code NULLS FIRST, dosage_form NULLS FIRST, strength_mg NULLS FIRST, therapeutic_area NULLS FIRST, is_active NULLS FIRST) AS rn
    FROM drug_products) WHERE rn = 1
),
typed_drug_products AS (
  SELECT product_id,
    product_name,
    ndc_code,
    dosage_form,
    CASE WHEN regexp_full_match(trim(strength_mg), '-?[0-9]+') THEN try_cast(trim(strength_mg) AS INTEGER) END AS strength_mg,
    therapeutic_area,
    CASE lower(trim(is_active)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_drug_products
),
silver_drug_products AS (
  SELECT product_id, product_name, ndc_code, dosage_form, strength_mg, therapeutic_area, is_active, _ingested_ts, _source_file,
    'ERP' AS _source_system, _ingested_ts AS _valid_from
  FROM typed_drug_products
  WHERE true
),
dim_product AS (
  SELECT product_id, product_name, ndc_code, dosage_form, strength_mg, therapeutic_area, is_active
  FROM silver_drug_products
),
first_distribution_centers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dc_id
      ORDER BY landed_ts, landed_file, dc_id NULLS FIRST, dc_name NULLS FIRST, country NULLS FIRST, region NULLS FIRST, capacity_units NULLS FIRST) AS rn
    FROM distribution_centers) WHERE rn = 1
),
typed_distribution_centers AS (
  SELECT dc_id,
    dc_name,
    country,
    region,
    CASE WHEN regexp_full_match(trim(capacity_units), '-?[0-9]+') THEN try_cast(trim(capacity_units) AS INTEGER) END AS capacity_units,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_distribution_centers
),
silver_distribution_centers AS (
  SELECT dc_id, dc_name, country, region, capacity_units, _ingested_ts, _source_file,
    'WMS' AS _source_system, _ingested_ts AS _valid_from
  FROM typed_distribution_centers
  WHERE true
),
dim_distribution_center AS (
  SELECT dc_id, dc_name, country, region, capacity_units
  FROM silver_distribution_centers
)
SELECT 'uniqueness:shipment_id' AS check_name, 'fact_shipment' AS table_name, count(*) = count(DISTINCT ROW(shipment_id)) AS passed,
  CAST(count(*) AS VARCHAR) || ' rows, ' || CAST(count(DISTINCT ROW(shipment_id)) AS VARCHAR) || ' distinct shipment_id' AS detail FROM fact_shipment
UNION ALL
SELECT 'uniqueness:event_id' AS check_name, 'fact_adverse_event' AS table_name, count(*) = count(DISTINCT ROW(event_id)) AS passed,
  CAST(count(*) AS VARCHAR) || ' rows, ' || CAST(count(DISTINCT ROW(event_id)) AS VARCHAR) || ' distinct event_id' AS detail FROM fact_adverse_event
UNION ALL
SELECT 'uniqueness:batch_id' AS check_name, 'fact_batch_release' AS table_name, count(*) = count(DISTINCT ROW(batch_id)) AS passed,
  CAST(count(*) AS VARCHAR) || ' rows, ' || CAST(count(DISTINCT ROW(batch_id)) AS VARCHAR) || ' distinct batch_id' AS detail FROM fact_batch_release
UNION ALL
SELECT 'uniqueness:site_id' AS check_name, 'dim_site' AS table_name, count(*) = count(DISTINCT ROW(site_id)) AS passed,
  CAST(count(*) AS VARCHAR) || ' rows, ' || CAST(count(DISTINCT ROW(site_id)) AS VARCHAR) || ' distinct site_id' AS detail FROM dim_site
UNION ALL
SELECT 'uniqueness:product_id' AS check_name, 'dim_product' AS table_name, count(*) = count(DISTINCT ROW(product_id)) AS passed,
  CAST(count(*) AS VARCHAR) || ' rows, ' || CAST(count(DISTINCT ROW(product_id)) AS VARCHAR) || ' distinct product_id' AS detail FROM dim_product
UNION ALL
SELECT 'uniqueness:dc_id' AS check_name, 'dim_distribution_center' AS table_name, count(*) = count(DISTINCT ROW(dc_id)) AS passed,
  CAST(count(*) AS VARCHAR) || ' rows, ' || CAST(count(DISTINCT ROW(dc_id)) AS VARCHAR) || ' distinct dc_id' AS detail FROM dim_distribution_center
