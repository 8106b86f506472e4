-- Reference result of record_change_log: values that differ between the copies of a record.
SELECT 'clinical_trial_sites' AS entity, record_key, copy_no, c.column_name, c.old_value, c.new_value,
  landed_ts AS changed_ts, landed_file AS source_file, 'CTMS' AS source_system
FROM (SELECT record_key, copy_no, landed_ts, landed_file, unnest(cells) AS c FROM (
  SELECT site_id AS record_key, landed_ts, landed_file, row_number() OVER w AS copy_no, [
    {'column_name': 'site_name', 'old_value': lag(site_name) OVER w, 'new_value': site_name},
    {'column_name': 'country', 'old_value': lag(country) OVER w, 'new_value': country},
    {'column_name': 'region', 'old_value': lag(region) OVER w, 'new_value': region},
    {'column_name': 'therapeutic_area', 'old_value': lag(therapeutic_area) OVER w, 'new_value': therapeutic_area},
    {'column_name': 'principal_investigator', 'old_value': lag(principal_investigator) OVER w, 'new_value': principal_investigator},
    {'column_name': 'activation_date', 'old_value': lag(activation_date) OVER w, 'new_value': activation_date},
    {'column_name': 'status', 'old_value': lag(status) OVER w, 'new_value': status}] AS cells
  FROM clinical_trial_sites WHERE site_id IS NOT NULL
  WINDOW w AS (PARTITION BY site_id ORDER BY landed_ts, landed_file, site_name NULLS FIRST, country NULLS FIRST, region NULLS FIRST, therapeutic_area NULLS FIRST, principal_investigator NULLS FIRST, activation_date NULLS FIRST, status NULLS FIRST)) WHERE copy_no > 1)
WHERE c.old_value IS DISTINCT FROM c.new_value
UNION ALL
SELECT 'drug_products' AS entity, record_key, copy_no, c.column_name, c.old_value, c.new_value,
  landed_ts AS changed_ts, landed_file AS source_file, 'ERP' AS source_system
FROM (SELECT record_key, copy_no, landed_ts, landed_file, unnest(cells) AS c FROM (
  SELECT product_id AS record_key, landed_ts, landed_file, row_number() OVER w AS copy_no, [
    {'column_name': 'product_name', 'old_value': lag(product_name) OVER w, 'new_value': product_name},
    {'column_name': 'ndc_code', 'old_value': lag(ndc_code) OVER w, 'new_value': ndc_code},
    {'column_name': 'dosage_form', 'old_value': lag(dosage_form) OVER w, 'new_value': dosage_form},
    {'column_name': 'strength_mg', 'old_value': lag(strength_mg) OVER w, 'new_value': strength_mg},
    {'column_name': 'therapeutic_area', 'old_value': lag(therapeutic_area) OVER w, 'new_value': therapeutic_area},
    {'column_name': 'is_active', 'old_value': lag(is_active) OVER w, 'new_value': is_active}] AS cells
  FROM drug_products WHERE product_id IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY landed_ts, landed_file, product_name NULLS FIRST, ndc_code NULLS FIRST, dosage_form NULLS FIRST, strength_mg NULLS FIRST, therapeutic_area NULLS FIRST, is_active NULLS FIRST)) WHERE copy_no > 1)
WHERE c.old_value IS DISTINCT FROM c.new_value
UNION ALL
SELECT 'distribution_centers' AS entity, record_key, copy_no, c.column_name, c.old_value, c.new_value,
  landed_ts AS changed_ts, landed_file AS source_file, 'WMS' AS source_system
FROM (SELECT record_key, copy_no, landed_ts, landed_file, unnest(cells) AS c FROM (
  SELECT dc_id AS record_key, landed_ts, landed_file, row_number() OVER w AS copy_no, [
    {'column_name': 'dc_name', 'old_value': lag(dc_name) OVER w, 'new_value': dc_name},
    {'column_name': 'country', 'old_value': lag(country) OVER w, 'new_value': country},
    {'column_name': 'region', 'old_value': lag(region) OVER w, 'new_value': region},
    {'column_name': 'capacity_units', 'old_value': lag(capacity_units) OVER w, 'new_value': capacity_units}] AS cells
  FROM distribution_centers WHERE dc_id IS NOT NULL
  WINDOW w AS (PARTITION BY dc_id ORDER BY landed_ts, landed_file, dc_name NULLS FIRST, country NULLS FIRST, region NULLS FIRST, capacity_units NULLS FIRST)) WHERE copy_no > 1)
WHERE c.old_value IS DISTINCT FROM c.new_value
UNION ALL
SELECT 'drug_batches' AS entity, record_key, copy_no, c.column_name, c.old_value, c.new_value,
  landed_ts AS changed_ts, landed_file AS source_file, 'MES' AS source_system
FROM (SELECT record_key, copy_no, landed_ts, landed_file, unnest(cells) AS c FROM (
  SELECT batch_id AS record_key, landed_ts, landed_file, row_number() OVER w AS copy_no, [
    {'column_name': 'product_id', 'old_value': lag(product_id) OVER w, 'new_value': product_id},
    {'column_name': 'manufacture_date', 'old_value': lag(manufacture_date) OVER w, 'new_value': manufacture_date},
    {'column_name': 'expiry_date', 'old_value': lag(expiry_date) OVER w, 'new_value': expiry_date},
    {'column_name': 'batch_size_units', 'old_value': lag(batch_size_units) OVER w, 'new_value': batch_size_units},
    {'column_name': 'qc_status', 'old_value': lag(qc_status) OVER w, 'new_value': qc_status},
    {'column_name': 'qc_release_date', 'old_value': lag(qc_release_date) OVER w, 'new_value': qc_release_date}] AS cells
  FROM drug_batches WHERE batch_id IS NOT NULL
  WINDOW w AS (PARTITION BY batch_id ORDER BY landed_ts, landed_file, product_id NULLS FIRST, manufacture_date NULLS FIRST, expiry_date NULLS FIRST, batch_size_units NULLS FIRST, qc_status NULLS FIRST, qc_release_date NULLS FIRST)) WHERE copy_no > 1)
WHERE c.old_value IS DISTINCT FROM c.new_value
UNION ALL
SELECT 'shipments' AS entity, record_key, copy_no, c.column_name, c.old_value, c.new_value,
  landed_ts AS changed_ts, landed_file AS source_file, 'WMS' AS source_system
FROM (SELECT record_key, copy_no, landed_ts, landed_file, unnest(cells) AS c FROM (
  SELECT shipment_id AS record_key, landed_ts, landed_file, row_number() OVER w AS copy_no, [
    {'column_name': 'batch_id', 'old_value': lag(batch_id) OVER w, 'new_value': batch_id},
    {'column_name': 'dc_id', 'old_value': lag(dc_id) OVER w, 'new_value': dc_id},
    {'column_name': 'site_id', 'old_value': lag(site_id) OVER w, 'new_value': site_id},
    {'column_name': 'ship_date', 'old_value': lag(ship_date) OVER w, 'new_value': ship_date},
    {'column_name': 'received_date', 'old_value': lag(received_date) OVER w, 'new_value': received_date},
    {'column_name': 'quantity_units', 'old_value': lag(quantity_units) OVER w, 'new_value': quantity_units},
    {'column_name': 'carrier', 'old_value': lag(carrier) OVER w, 'new_value': carrier},
    {'column_name': 'temperature_excursion_flag', 'old_value': lag(temperature_excursion_flag) OVER w, 'new_value': temperature_excursion_flag},
    {'column_name': 'tracking_no', 'old_value': lag(tracking_no) OVER w, 'new_value': tracking_no}] AS cells
  FROM shipments WHERE shipment_id IS NOT NULL
  WINDOW w AS (PARTITION BY shipment_id ORDER BY landed_ts, landed_file, batch_id NULLS FIRST, dc_id NULLS FIRST, site_id NULLS FIRST, ship_date NULLS FIRST, received_date NULLS FIRST, quantity_units NULLS FIRST, carrier NULLS FIRST, temperature_excursion_flag NULLS FIRST, tracking_no NULLS FIRST)) WHERE copy_no > 1)
WHERE c.old_value IS DISTINCT FROM c.new_value
UNION ALL
SELECT 'adverse_events' AS entity, record_key, copy_no, c.column_name, c.old_value, c.new_value,
  landed_ts AS changed_ts, landed_file AS source_file, 'SAFETY_DB' AS source_system
FROM (SELECT record_key, copy_no, landed_ts, landed_file, unnest(cells) AS c FROM (
  SELECT event_id AS record_key, landed_ts, landed_file, row_number() OVER w AS copy_no, [
    {'column_name': 'batch_id', 'old_value': lag(batch_id) OVER w, 'new_value': batch_id},
    {'column_name': 'site_id', 'old_value': lag(site_id) OVER w, 'new_value': site_id},
    {'column_name': 'report_date', 'old_value': lag(report_date) OVER w, 'new_value': report_date},
    {'column_name': 'severity', 'old_value': lag(severity) OVER w, 'new_value': severity},
    {'column_name': 'event_type', 'old_value': lag(event_type) OVER w, 'new_value': event_type},
    {'column_name': 'patient_age_band', 'old_value': lag(patient_age_band) OVER w, 'new_value': patient_age_band},
    {'column_name': 'patient_sex', 'old_value': lag(patient_sex) OVER w, 'new_value': patient_sex},
    {'column_name': 'reconciled_flag', 'old_value': lag(reconciled_flag) OVER w, 'new_value': reconciled_flag}] AS cells
  FROM adverse_events WHERE event_id IS NOT NULL
  WINDOW w AS (PARTITION BY event_id ORDER BY landed_ts, landed_file, batch_id NULLS FIRST, site_id NULLS FIRST, report_date NULLS FIRST, severity NULLS FIRST, event_type NULLS FIRST, patient_age_band NULLS FIRST, patient_sex NULLS FIRST, reconciled_flag NULLS FIRST)) WHERE copy_no > 1)
WHERE c.old_value IS DISTINCT FROM c.new_value
UNION ALL
SELECT 'inventory_snapshots' AS entity, record_key, copy_no, c.column_name, c.old_value, c.new_value,
  landed_ts AS changed_ts, landed_file AS source_file, 'WMS' AS source_system
FROM (SELECT record_key, copy_no, landed_ts, landed_file, unnest(cells) AS c FROM (
  SELECT snapshot_date || '|' || dc_id || '|' || product_id AS record_key, landed_ts, landed_file, row_number() OVER w AS copy_no, [
    {'column_name': 'on_hand_qty', 'old_value': lag(on_hand_qty) OVER w, 'new_value': on_hand_qty},
    {'column_name': 'reorder_point', 'old_value': lag(reorder_point) OVER w, 'new_value': reorder_point}] AS cells
  FROM inventory_snapshots WHERE snapshot_date IS NOT NULL AND dc_id IS NOT NULL AND product_id IS NOT NULL
  WINDOW w AS (PARTITION BY snapshot_date, dc_id, product_id ORDER BY landed_ts, landed_file, on_hand_qty NULLS FIRST, reorder_point NULLS FIRST)) WHERE copy_no > 1)
WHERE c.old_value IS DISTINCT FROM c.new_value
