-- Reference result of bronze_distribution_centers: every landed row once, as landed text, with ingest time and file.
SELECT dc_id, dc_name, country, region, capacity_units, landed_ts AS _ingested_ts, landed_file AS _source_file
FROM distribution_centers
