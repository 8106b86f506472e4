-- Reference result of bronze_drug_batches: every landed row once, as landed text, with ingest time and file.
SELECT batch_id, product_id, manufacture_date, expiry_date, batch_size_units, qc_status, qc_release_date, landed_ts AS _ingested_ts, landed_file AS _source_file
FROM drug_batches
