-- Reference result of kpi_cube: every measure under every grouping.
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
),
silver_inventory_snapshots AS (
  SELECT snapshot_date, dc_id, product_id, on_hand_qty, reorder_point, _ingested_ts, _source_file,
    'WMS' AS _source_system, _ingested_ts AS _valid_from
  FROM typed_inventory_snapshots
  WHERE coalesce(on_hand_qty >= 0, false)
),
fact_inventory_snapshot AS (
  SELECT snapshot_date, CAST(year(snapshot_date) * 10000 + month(snapshot_date) * 100 + day(snapshot_date) AS INTEGER) AS snapshot_date_key,
    dc_id, product_id, on_hand_qty, reorder_point,
    on_hand_qty < reorder_point AS is_below_reorder
  FROM silver_inventory_snapshots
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
),
days AS (
  SELECT CAST(year(dd) AS INTEGER) AS year, CAST(year(dd) * 10000 + month(dd) * 100 + day(dd) AS INTEGER) AS date_key
  FROM (SELECT CAST(range AS DATE) AS dd FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
),
batches AS (
  SELECT p.therapeutic_area AS area, b.* FROM fact_batch_release b LEFT JOIN dim_product p ON b.product_id = p.product_id
),
shipped AS (
  SELECT b.area, t.country, c.region, d.year, s.* FROM fact_shipment s LEFT JOIN batches b ON s.batch_id = b.batch_id
  LEFT JOIN dim_site t ON s.site_id = t.site_id LEFT JOIN dim_distribution_center c ON s.dc_id = c.dc_id
  LEFT JOIN days d ON s.ship_date_key = d.date_key
),
reported AS (
  SELECT b.area, t.country, d.year, e.* FROM fact_adverse_event e LEFT JOIN batches b ON e.batch_id = b.batch_id
  LEFT JOIN dim_site t ON e.site_id = t.site_id LEFT JOIN days d ON e.report_date_key = d.date_key
),
stock AS (
  SELECT p.therapeutic_area AS area, c.region, d.year, i.* FROM fact_inventory_snapshot i LEFT JOIN dim_product p ON i.product_id = p.product_id
  LEFT JOIN dim_distribution_center c ON i.dc_id = c.dc_id LEFT JOIN days d ON i.snapshot_date_key = d.date_key
),
released AS (
  SELECT CASE grouping(area) WHEN 0 THEN 'area' ELSE '' END AS grouped_by, area,
    count(*) FILTER (WHERE is_released) / CAST(count(*) AS DOUBLE) AS rate, avg(days_to_release) AS days
  FROM batches GROUP BY CUBE (area)
),
delivered AS (
  SELECT concat_ws(',', CASE grouping(area) WHEN 0 THEN 'area' END, CASE grouping(country) WHEN 0 THEN 'country' END,
      CASE grouping(region) WHEN 0 THEN 'region' END, CASE grouping(year) WHEN 0 THEN 'year' END) AS grouped_by,
    area, country, region, year, count(*) FILTER (WHERE temperature_excursion_flag) / CAST(count(*) AS DOUBLE) AS rate,
    count(*) FILTER (WHERE transit_days <= 5) AS on_time
  FROM shipped GROUP BY CUBE (area, country, region, year)
),
serious AS (
  SELECT concat_ws(',', CASE grouping(area) WHEN 0 THEN 'area' END, CASE grouping(country) WHEN 0 THEN 'country' END,
      CASE grouping(year) WHEN 0 THEN 'year' END) AS grouped_by,
    area, country, year, count(*) FILTER (WHERE is_serious) / CAST(count(*) AS DOUBLE) AS rate
  FROM reported GROUP BY CUBE (area, country, year)
),
latest AS (
  SELECT grouping(area) AS ga, grouping(region) AS gr, grouping(year) AS gy, area, region, year, max(snapshot_date) AS last_date
  FROM stock GROUP BY CUBE (area, region, year)
),
below AS (
  SELECT concat_ws(',', CASE ga WHEN 0 THEN 'area' END, CASE gr WHEN 0 THEN 'region' END, CASE gy WHEN 0 THEN 'year' END) AS grouped_by,
    l.area, l.region, l.year, count(DISTINCT s.dc_id) FILTER (WHERE s.is_below_reorder) AS dcs
  FROM latest l LEFT JOIN stock s ON s.snapshot_date = l.last_date AND (ga = 1 OR s.area IS NOT DISTINCT FROM l.area)
    AND (gr = 1 OR s.region IS NOT DISTINCT FROM l.region) AND (gy = 1 OR s.year IS NOT DISTINCT FROM l.year)
  GROUP BY ALL
)
SELECT 'release_rate' AS measure, grouped_by, area, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS region,
  CAST(NULL AS INTEGER) AS year, rate AS value FROM released
UNION ALL SELECT 'avg_days_to_release', grouped_by, area, NULL, NULL, NULL, days FROM released
UNION ALL SELECT 'excursion_rate', grouped_by, area, country, region, year, rate FROM delivered
UNION ALL SELECT 'on_time_shipments', grouped_by, area, country, region, year, on_time FROM delivered
UNION ALL SELECT 'sae_rate', grouped_by, area, country, NULL, year, rate FROM serious
UNION ALL SELECT 'sae_rate_yoy', s.grouped_by, s.area, s.country, NULL, s.year, s.rate - p.rate
  FROM serious s LEFT JOIN serious p ON s.grouped_by = p.grouped_by AND s.year = p.year + 1
    AND s.area IS NOT DISTINCT FROM p.area AND s.country IS NOT DISTINCT FROM p.country
  WHERE s.grouped_by LIKE '%year'
UNION ALL SELECT 'dcs_below_reorder', grouped_by, area, NULL, region, year, dcs FROM below
