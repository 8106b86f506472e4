-- Reference result of fact_adverse_event.
WITH first_adverse_events AS (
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
)
SELECT * FROM fact_adverse_event
