-- Reference result of fact_shipment.
WITH first_shipments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id
      ORDER BY landed_ts, landed_file, shipment_id NULLS FIRST, batch_id NULLS FIRST, dc_id NULLS FIRST, site_id NULLS FIRST, ship_date NULLS FIRST, received_date NULLS FIRST, quantity_units NULLS FIRST, carrier NULLS FIRST, temperature_excursion_flag NULLS FIRST, tracking_no NULLS FIRST) AS rn
    FROM shipments) WHERE rn = 1
),
typed_shipments AS (
  SELECT shipment_id,
    batch_id,
    dc_id,
    site_id,
    CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(ship_date) AS DATE) END AS ship_date,
    CASE WHEN regexp_full_match(trim(received_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(received_date) AS DATE) END AS received_date,
    CASE WHEN regexp_full_match(trim(quantity_units), '-?[0-9]+') THEN try_cast(trim(quantity_units) AS INTEGER) END AS quantity_units,
    carrier,
    CASE lower(trim(temperature_excursion_flag)) WHEN 'true' THEN true WHEN 'false' THEN false END AS temperature_excursion_flag,
    tracking_no,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_shipments
),
silver_shipments AS (
  SELECT shipment_id, batch_id, dc_id, site_id, ship_date, received_date, quantity_units, carrier, temperature_excursion_flag, tracking_no, _ingested_ts, _source_file,
    'WMS' AS _source_system, _ingested_ts AS _valid_from,
    CASE WHEN coalesce(received_date >= ship_date, false) THEN []::VARCHAR[] ELSE ['received_after_shipped'] END AS _warnings
  FROM typed_shipments
  WHERE coalesce(shipment_id IS NOT NULL AND batch_id IS NOT NULL, false) AND coalesce(quantity_units > 0, false)
),
fact_shipment AS (
  SELECT shipment_id, batch_id, dc_id, site_id, ship_date, received_date,
    CAST(year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date) AS INTEGER) AS ship_date_key,
    quantity_units, carrier, temperature_excursion_flag,
    CAST(received_date - ship_date AS INTEGER) AS transit_days
  FROM silver_shipments
)
SELECT * FROM fact_shipment
