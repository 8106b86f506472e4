-- Reference result of bronze_inventory_snapshots: every landed row once, as landed text, with ingest time and file.
SELECT snapshot_date, dc_id, product_id, on_hand_qty, reorder_point, landed_ts AS _ingested_ts, landed_file AS _source_file
FROM inventory_snapshots
