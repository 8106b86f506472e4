-- Reference result of dim_product.
WITH first_drug_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY landed_ts, landed_file, product_id NULLS FIRST, product_name NULLS FIRST, ndc_code NULLS FIRST, dosage_form NULLS FIRST, strength_mg NULLS FIRST, therapeutic_area NULLS FIRST, is_active NULLS FIRST) AS rn
    FROM drug_products) WHERE rn = 1
),
typed_drug_products AS (
  SELECT product_id,
    product_name,
    ndc_code,
    dosage_form,
    CASE WHEN regexp_full_match(trim(strength_mg), '-?[0-9]+') THEN try_cast(trim(strength_mg) AS INTEGER) END AS strength_mg,
    therapeutic_area,
    CASE lower(trim(is_active)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
    landed_ts AS _ingested_ts, landed_file AS _source_file
  FROM first_drug_products
),
silver_drug_products AS (
  SELECT product_id, product_name, ndc_code, dosage_form, strength_mg, therapeutic_area, is_active, _ingested_ts, _source_file,
    'ERP' AS _source_system, _ingested_ts AS _valid_from
  FROM typed_drug_products
  WHERE true
),
dim_product AS (
  SELECT product_id, product_name, ndc_code, dosage_form, strength_mg, therapeutic_area, is_active
  FROM silver_drug_products
)
SELECT * FROM dim_product
