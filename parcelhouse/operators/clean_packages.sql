-- clean packages: reference SQL (DuckDB) over the raw feed.
SELECT package_id, package_type, package_category, weight, CASE WHEN weight IS NULL THEN 'Unknown' WHEN weight <= 1 THEN 'Light' WHEN weight <= 10 THEN 'Medium' ELSE 'Heavy' END AS weight_category, length_cm, width_cm, height_cm, TRY_CAST(round(length_cm * width_cm * height_cm, 2) AS DECIMAL(18,2)) AS volume_cm3, is_fragile, is_insured, item_description FROM (SELECT package_id, package_type, package_category, weight, length_cm, width_cm, height_cm, is_fragile, is_insured, item_description FROM (SELECT *, row_number() OVER (PARTITION BY upper(package_id), upper(package_type), upper(package_category), weight, length_cm, width_cm, height_cm, is_fragile, is_insured, upper(item_description) ORDER BY package_id NULLS FIRST, package_type NULLS FIRST, package_category NULLS FIRST, weight NULLS FIRST, length_cm NULLS FIRST, width_cm NULLS FIRST, height_cm NULLS FIRST, is_fragile NULLS FIRST, is_insured NULLS FIRST, item_description NULLS FIRST) AS rn FROM (SELECT upper(trim(package_id, ' ')) AS package_id, CASE WHEN upper(trim(package_type, ' ')) IN ('DOCUMENT') THEN 'Document' WHEN upper(trim(package_type, ' ')) IN ('PARCEL') THEN 'Parcel' WHEN upper(trim(package_type, ' ')) IN ('ELECTRONICS') THEN 'Electronics' WHEN upper(trim(package_type, ' ')) IN ('FOOD') THEN 'Food' WHEN upper(trim(package_type, ' ')) IN ('CARGO') THEN 'Cargo' WHEN upper(trim(package_type, ' ')) IN ('FRAGILE GOODS') THEN 'Fragile Goods' WHEN upper(trim(package_type, ' ')) IN ('CLOTHING') THEN 'Clothing' WHEN upper(trim(package_type, ' ')) IN ('SPARE PARTS') THEN 'Spare Parts' ELSE 'Unknown' END AS package_type,
  CASE WHEN upper(trim(package_category, ' ')) IN ('SMALL') THEN 'Small' WHEN upper(trim(package_category, ' ')) IN ('MEDIUM') THEN 'Medium' WHEN upper(trim(package_category, ' ')) IN ('LARGE') THEN 'Large' WHEN upper(trim(package_category, ' ')) IN ('CARGO') THEN 'Cargo' ELSE 'Unknown' END AS package_category, CASE WHEN regexp_matches(regexp_replace(replace(upper(trim(weight, ' ')), 'KG', ''), '[ ,]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(replace(upper(trim(weight, ' ')), 'KG', ''), '[ ,]', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS weight,
  CASE WHEN regexp_matches(NULLIF(trim(length_cm, ' '), ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(round(TRY_CAST(NULLIF(trim(length_cm, ' '), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS length_cm, CASE WHEN regexp_matches(NULLIF(trim(width_cm, ' '), ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(round(TRY_CAST(NULLIF(trim(width_cm, ' '), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS width_cm, CASE WHEN regexp_matches(NULLIF(trim(height_cm, ' '), ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(round(TRY_CAST(NULLIF(trim(height_cm, ' '), '') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS height_cm,
  COALESCE(upper(trim(fragile_flag, ' ')) IN ('YES', 'Y', 'ACTIVE', 'AKTIF', '1', 'TRUE'), false) AS is_fragile, COALESCE(upper(trim(insured_flag, ' ')) IN ('YES', 'Y', 'ACTIVE', 'AKTIF', '1', 'TRUE'), false) AS is_insured,
  COALESCE(NULLIF(trim(item_description, ' '), ''), 'Unknown') AS item_description
FROM packages WHERE NULLIF(trim(package_id, ' '), '') IS NOT NULL)) WHERE rn = 1)
