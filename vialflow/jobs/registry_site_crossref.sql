-- Reference result of registry_site_crossref: registered trials per site.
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
readable AS (
  SELECT doc, landed_ts, landed_file, CAST(doc AS JSON) AS j FROM registry_records
  WHERE ends_with(landed_file, '.json') AND CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.registry_id') = 'VARCHAR'
    AND json_extract_string(doc, '$.registry_id') <> '' ELSE false END
),
records AS (
  SELECT * FROM (SELECT j, row_number() OVER (PARTITION BY json_extract_string(j, '$.registry_id') ORDER BY
    CASE WHEN json_type(j, '$.version') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.version' AS BIGINT) END DESC NULLS LAST,
    landed_ts DESC, landed_file DESC, doc DESC) AS rn, j ->> '$.registry_id' AS registry_id FROM readable) WHERE rn = 1
),
named AS (
  SELECT DISTINCT registry_id, unnest(CAST(j -> '$.site_ids' AS VARCHAR[])) AS site_id, j ->> '$.overall_status' AS status,
    CAST(j -> '$.conditions' AS VARCHAR[]) AS conditions FROM records
)
SELECT coalesce(s.site_id, n.site_id) AS site_id, s.site_name, s.site_id IS NOT NULL AS in_site_master,
  count(n.registry_id) AS trials, count(*) FILTER (WHERE n.status = 'Recruiting') AS recruiting_trials,
  count(*) FILTER (WHERE list_contains(n.conditions, s.therapeutic_area)) AS area_trials
FROM (SELECT * FROM dim_site WHERE site_id IS NOT NULL) s FULL JOIN (SELECT * FROM named WHERE site_id IS NOT NULL) n ON s.site_id = n.site_id
GROUP BY ALL
