-- Reference result of measure_inventory_below_reorder.
WITH first_inventory_snapshots AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, dc_id, product_id
      ORDER BY landed_ts, landed_file, snapshot_date NULLS FIRST, dc_id NULLS FIRST, product_id NULLS FIRST, on_hand_qty NULLS FIRST, reorder_point NULLS FIRST) AS rn
    FROM inventory_snapshots) WHERE rn = 1
),
typed_inventory_snapshots AS (
  SELECT CASE WHEN regexp_full_match(trim(snapshot_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(snapshot_date) AS DATE) END AS snapshot_date,
    dc_id,
    product_id,
    CASE WHEN regexp_full_match(trim(on_hand_qty), '-?[0-9]+') THEN try_cast(trim(on_hand_qty) AS INTEGER) END AS on_hand_qty,
    CASE WHEN regexp_full_match(trim(reorder_point), '-?[0-9]+') THEN try_cast(trim(reorder_point) AS INTEGER) END AS reorder_point,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_inventory_snapshots
),
silver_inventory_snapshots AS (
  SELECT snapshot_date, dc_id, product_id, on_hand_qty, reorder_point, _ingested_ts, _source_file,
    'WMS' AS _source_system, _ingested_ts AS _valid_from
  FROM typed_inventory_snapshots
  WHERE coalesce(on_hand_qty >= 0, false)
),
fact_inventory_snapshot AS (
  SELECT snapshot_date, CAST(year(snapshot_date) * 10000 + month(snapshot_date) * 100 + day(snapshot_date) AS INTEGER) AS snapshot_date_key,
    dc_id, product_id, on_hand_qty, reorder_point,
    on_hand_qty < reorder_point AS is_below_reorder
  FROM silver_inventory_snapshots
),
first_distribution_centers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dc_id
      ORDER BY landed_ts, landed_file, dc_id NULLS FIRST, dc_name NULLS FIRST, country NULLS FIRST, region NULLS FIRST, capacity_units NULLS FIRST) AS rn
    FROM distribution_centers) WHERE rn = 1
),
typed_distribution_centers AS (
  SELECT dc_id,
    dc_name,
    country,
    region,
    CASE WHEN regexp_full_match(trim(capacity_units), '-?[0-9]+') THEN try_cast(trim(capacity_units) AS INTEGER) END AS capacity_units,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_distribution_centers
),
silver_distribution_centers AS (
  SELECT dc_id, dc_name, country, region, capacity_units, _ingested_ts, _source_file,
    'WMS' AS _source_system, _ingested_ts AS _valid_from
  FROM typed_distribution_centers
  WHERE true
),
dim_distribution_center AS (
  SELECT dc_id, dc_name, country, region, capacity_units
  FROM silver_distribution_centers
)
, with_region AS (
  SELECT i.*, d.region FROM fact_inventory_snapshot i LEFT JOIN dim_distribution_center d ON i.dc_id = d.dc_id
), latest AS (
  SELECT region, max(snapshot_date) AS latest_snapshot_date FROM with_region GROUP BY ALL
)
SELECT l.region, l.latest_snapshot_date,
  (SELECT count(DISTINCT w.dc_id) FROM with_region w
   WHERE w.region IS NOT DISTINCT FROM l.region AND w.snapshot_date = l.latest_snapshot_date
     AND coalesce(w.is_below_reorder, false)) AS dcs_below_reorder
FROM latest l
