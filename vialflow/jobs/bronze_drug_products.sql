-- Reference result of bronze_drug_products: every landed row once, as landed text, with ingest time and file.
SELECT product_id, product_name, ndc_code, dosage_form, strength_mg, therapeutic_area, is_active, landed_ts AS _ingested_ts, landed_file AS _source_file
FROM drug_products
