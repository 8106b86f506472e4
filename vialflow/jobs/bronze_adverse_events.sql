-- Reference result of bronze_adverse_events: every landed row once, as landed text, with ingest time and file.
SELECT event_id, batch_id, site_id, report_date, severity, event_type, patient_age_band, patient_sex, reconciled_flag, landed_ts AS _ingested_ts, landed_file AS _source_file
FROM adverse_events
