-- clean branches: reference SQL (DuckDB) over the raw feed.
SELECT branch_id, branch_name, branch_type, address, city, province, region, manager_name, opening_date, is_active FROM (SELECT *, row_number() OVER (PARTITION BY upper(branch_id), upper(branch_name), upper(branch_type), upper(address), upper(city), upper(province), upper(region), upper(manager_name), opening_date, is_active ORDER BY branch_id NULLS FIRST, branch_name NULLS FIRST, branch_type NULLS FIRST, address NULLS FIRST, city NULLS FIRST, province NULLS FIRST, region NULLS FIRST, manager_name NULLS FIRST, opening_date NULLS FIRST, is_active NULLS FIRST) AS rn FROM (SELECT upper(trim(branch_id, ' ')) AS branch_id, COALESCE(CASE WHEN upper(trim(branch_name, ' ')) IN ('LDR JKT PUSAT', 'LDR JAKARTA-PUSAT') THEN 'LDR Jakarta Pusat' END, NULLIF(trim(branch_name, ' '), ''), 'Unknown') AS branch_name,
  CASE WHEN upper(trim(branch_type, ' ')) IN ('MAIN BRANCH', 'MAIN', 'CABANG UTAMA') THEN 'Main Branch' WHEN upper(trim(branch_type, ' ')) IN ('OUTLET', 'AGENT', 'AGEN') THEN 'Outlet' WHEN upper(trim(branch_type, ' ')) IN ('WAREHOUSE', 'GUDANG') THEN 'Warehouse' WHEN upper(trim(branch_type, ' ')) IN ('SORTING CENTER') THEN 'Sorting Center' ELSE 'Unknown' END AS branch_type, COALESCE(NULLIF(trim(address, ' '), ''), 'Unknown') AS address,
  COALESCE(CASE WHEN upper(trim(city, ' ')) IN ('JKT PUSAT', 'JAKARTA-PUSAT', 'JAKARTA PUSAT') THEN 'Jakarta Pusat' WHEN upper(trim(city, ' ')) IN ('JKT', 'DKI JAKARTA') THEN 'Jakarta' END, NULLIF(trim(city, ' '), ''), 'Unknown') AS city, COALESCE(NULLIF(trim(province, ' '), ''), 'Unknown') AS province, COALESCE(NULLIF(trim(region, ' '), ''), 'Unknown') AS region,
  COALESCE(upper(NULLIF(trim(manager_name, ' '), '')), 'Unknown') AS manager_name, COALESCE(CASE WHEN regexp_matches(NULLIF(trim(opening_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(opening_date, ' '), ''), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(opening_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(opening_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(opening_date, ' '), ''), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(opening_date, ' '), ''), '%Y/%m/%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(opening_date, ' '), ''), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(NULLIF(trim(opening_date, ' '), ''), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(opening_date, ' '), ''), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(NULLIF(trim(opening_date, ' '), ''), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(opening_date, ' '), ''), '^[A-Za-z]{3} \d{1,2} \d{4}$') THEN CAST(try_strptime(NULLIF(trim(opening_date, ' '), ''), '%b %d %Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(opening_date, ' '), ''), '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN CAST(try_strptime(NULLIF(trim(opening_date, ' '), ''), '%b %d, %Y') AS DATE) END) AS opening_date, COALESCE(upper(trim(is_active, ' ')) IN ('YES', 'Y', 'ACTIVE', 'AKTIF', '1', 'TRUE'), false) AS is_active
FROM branches WHERE NULLIF(trim(branch_id, ' '), '') IS NOT NULL)) WHERE rn = 1
