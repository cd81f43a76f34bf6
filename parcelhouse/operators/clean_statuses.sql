-- clean statuses: reference SQL (DuckDB) over the raw feed.
WITH c AS (SELECT status_code, status_name, status_category, status_description FROM (SELECT *, row_number() OVER (PARTITION BY upper(status_code), upper(status_name), upper(status_category), upper(status_description) ORDER BY status_code NULLS FIRST, status_name NULLS FIRST, status_category NULLS FIRST, status_description NULLS FIRST) AS rn FROM (SELECT upper(trim(status_code, ' ')) AS status_code, trim(status_name, ' ') AS status_name,
  trim(status_category, ' ') AS status_category, trim(status_description, ' ') AS status_description
FROM shipment_status WHERE NULLIF(trim(status_code, ' '), '') IS NOT NULL)) WHERE rn = 1)
SELECT * FROM c UNION ALL SELECT 'UNKNOWN', 'Unknown', 'Unknown', 'Unmapped shipment status' WHERE NOT EXISTS (SELECT 1 FROM c WHERE status_code = 'UNKNOWN')
