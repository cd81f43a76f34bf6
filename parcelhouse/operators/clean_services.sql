-- clean services: reference SQL (DuckDB) over the raw feed.
SELECT service_code, service_name, service_category, delivery_estimation, max_weight, is_cod_available, is_active FROM (SELECT *, row_number() OVER (PARTITION BY upper(service_code), upper(service_name), upper(service_category), upper(delivery_estimation), max_weight, is_cod_available, is_active ORDER BY service_code NULLS FIRST, service_name NULLS FIRST, service_category NULLS FIRST, delivery_estimation NULLS FIRST, max_weight NULLS FIRST, is_cod_available NULLS FIRST, is_active NULLS FIRST) AS rn FROM (SELECT upper(trim(service_code, ' ')) AS service_code, COALESCE(NULLIF(trim(service_name, ' '), ''), 'Unknown') AS service_name,
  CASE WHEN upper(trim(service_category, ' ')) IN ('REGULAR', 'REG') THEN 'Regular' WHEN upper(trim(service_category, ' ')) IN ('EXPRESS', 'EXP') THEN 'Express' WHEN upper(trim(service_category, ' ')) IN ('ECONOMY', 'ECO') THEN 'Economy' WHEN upper(trim(service_category, ' ')) IN ('CARGO', 'TRUCKING') THEN 'Cargo' ELSE 'Unknown' END AS service_category, COALESCE(NULLIF(trim(delivery_estimation, ' '), ''), 'Unknown') AS delivery_estimation,
  CASE WHEN regexp_matches(regexp_replace(replace(upper(trim(max_weight, ' ')), 'KG', ''), '[ ,]', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(replace(upper(trim(max_weight, ' ')), 'KG', ''), '[ ,]', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS max_weight, COALESCE(upper(trim(cod_available, ' ')) IN ('YES', 'Y', 'TRUE', '1', 'AVAILABLE'), false) AS is_cod_available,
  COALESCE(upper(trim(status, ' ')) IN ('YES', 'Y', 'ACTIVE', 'AKTIF', '1', 'TRUE'), false) AS is_active
FROM services WHERE NULLIF(trim(service_code, ' '), '') IS NOT NULL)) WHERE rn = 1
