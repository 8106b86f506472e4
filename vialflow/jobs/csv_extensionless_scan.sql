-- Reference result of csv_extensionless_scan: typed rows of every batch file.
SELECT batch_id,
  product_id,
  CASE WHEN regexp_full_match(trim(manufacture_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(manufacture_date) AS DATE) END AS manufacture_date,
  CASE WHEN regexp_full_match(trim(expiry_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(expiry_date) AS DATE) END AS expiry_date,
  CASE WHEN regexp_full_match(trim(batch_size_units), '-?[0-9]+') THEN try_cast(trim(batch_size_units) AS INTEGER) END AS batch_size_units,
  qc_status,
  CASE WHEN regexp_full_match(trim(qc_release_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(qc_release_date) AS DATE) END AS qc_release_date
FROM drug_batches
