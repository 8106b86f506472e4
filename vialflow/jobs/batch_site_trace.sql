-- Reference result of batch_site_trace: shipments and events per batch and site.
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
pairs AS (
  SELECT batch_id, site_id FROM fact_shipment UNION SELECT batch_id, site_id FROM fact_adverse_event
),
shipped AS (
  SELECT batch_id, site_id, count(*) AS shipments, sum(quantity_units) AS units_shipped,
    count(*) FILTER (WHERE temperature_excursion_flag) AS excursions
  FROM fact_shipment GROUP BY ALL
),
reported AS (
  SELECT batch_id, site_id, count(*) AS events, count(*) FILTER (WHERE is_serious) AS sae_events
  FROM fact_adverse_event GROUP BY ALL
)
SELECT p.batch_id, p.site_id, b.product_id, b.qc_status, coalesce(s.shipments, 0) AS shipments,
  CAST(coalesce(s.units_shipped, 0) AS BIGINT) AS units_shipped, coalesce(s.excursions, 0) AS excursions,
  coalesce(e.events, 0) AS events, coalesce(e.sae_events, 0) AS sae_events
FROM pairs p
LEFT JOIN shipped s ON p.batch_id IS NOT DISTINCT FROM s.batch_id AND p.site_id IS NOT DISTINCT FROM s.site_id
LEFT JOIN reported e ON p.batch_id IS NOT DISTINCT FROM e.batch_id AND p.site_id IS NOT DISTINCT FROM e.site_id
LEFT JOIN fact_batch_release b ON p.batch_id = b.batch_id
