-- Reference result of dim_distribution_center.
WITH first_distribution_centers AS (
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
SELECT * FROM dim_distribution_center
