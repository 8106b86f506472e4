-- Reference result of column_mask for viewer usr_0042.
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
)
SELECT site_id, site_name, country, region, therapeutic_area,
  CASE WHEN EXISTS (SELECT 1 FROM group_members WHERE user_name = 'usr_0042' AND group_name = 'admins') THEN principal_investigator ELSE 'REDACTED' END AS principal_investigator,
  activation_date, status
FROM dim_site
