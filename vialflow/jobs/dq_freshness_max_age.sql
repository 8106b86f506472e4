-- Reference result of dq_freshness_max_age: data landed within 90 days of 2027-01-01.
SELECT 'freshness:max_age' AS check_name, 'bronze_shipments' AS table_name,
  coalesce(max(landed_ts) >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 2160 HOUR, false) AS passed,
  'max _ingested_ts=' || coalesce(CAST(max(CAST(landed_ts AS TIMESTAMP)) AS VARCHAR), 'None') AS detail
FROM shipments
UNION ALL
SELECT 'freshness:max_age' AS check_name, 'bronze_adverse_events' AS table_name,
  coalesce(max(landed_ts) >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 2160 HOUR, false) AS passed,
  'max _ingested_ts=' || coalesce(CAST(max(CAST(landed_ts AS TIMESTAMP)) AS VARCHAR), 'None') AS detail
FROM adverse_events
UNION ALL
SELECT 'freshness:max_age' AS check_name, 'bronze_inventory_snapshots' AS table_name,
  coalesce(max(landed_ts) >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 2160 HOUR, false) AS passed,
  'max _ingested_ts=' || coalesce(CAST(max(CAST(landed_ts AS TIMESTAMP)) AS VARCHAR), 'None') AS detail
FROM inventory_snapshots
