-- Reference result of access_review: what every user sees of the masked and the restricted table.
WITH first_clinical_trial_sites AS (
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
users AS (
  SELECT user_name, list_sort(list(DISTINCT group_name)) AS groups, bool_or(group_name = 'admins') AS is_admin
  FROM group_members GROUP BY user_name
),
sites AS (SELECT count(*) AS n FROM dim_site),
events AS (SELECT count(*) AS n, count(*) FILTER (WHERE severity <> 'SAE') AS mild FROM fact_adverse_event)
SELECT user_name, 'dim_site' AS table_name, groups, is_admin, n AS visible_rows, 0 AS hidden_rows,
  CASE WHEN is_admin THEN 0 ELSE n END AS masked_values
FROM users, sites
UNION ALL
SELECT user_name, 'fact_adverse_event', groups, is_admin, CASE WHEN is_admin THEN n ELSE mild END,
  CASE WHEN is_admin THEN 0 ELSE n - mild END, 0
FROM users, events
