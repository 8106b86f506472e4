-- Reference result of fact_batch_release.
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
)
SELECT * FROM fact_batch_release
