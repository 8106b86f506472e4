-- Reference result of bronze_shipments: every landed row once, as landed text, with ingest time and file.
SELECT shipment_id, batch_id, dc_id, site_id, ship_date, received_date, quantity_units, carrier, temperature_excursion_flag, tracking_no, landed_ts AS _ingested_ts, landed_file AS _source_file
FROM shipments
