-- Reference result of bronze_clinical_trial_sites: every landed row once, as landed text, with ingest time and file.
SELECT site_id, site_name, country, region, therapeutic_area, principal_investigator, activation_date, status, landed_ts AS _ingested_ts, landed_file AS _source_file
FROM clinical_trial_sites
