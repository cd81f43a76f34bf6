-- clean couriers: reference SQL (DuckDB) over the raw feed.
WITH c AS (SELECT courier_id, courier_name, gender, phone, branch_id, vehicle_type, hire_date, employee_status, is_active FROM (SELECT *, row_number() OVER (PARTITION BY upper(courier_id), upper(courier_name), upper(gender), upper(phone), upper(branch_id), upper(vehicle_type), hire_date, upper(employee_status), is_active ORDER BY courier_id NULLS FIRST, courier_name NULLS FIRST, gender NULLS FIRST, phone NULLS FIRST, branch_id NULLS FIRST, vehicle_type NULLS FIRST, hire_date NULLS FIRST, employee_status NULLS FIRST, is_active NULLS FIRST) AS rn FROM (SELECT upper(trim(courier_id, ' ')) AS courier_id, COALESCE(upper(NULLIF(trim(courier_name, ' '), '')), 'Unknown Courier') AS courier_name,
  CASE WHEN upper(trim(gender, ' ')) IN ('MALE', 'M', 'L', 'LAKI-LAKI') THEN 'Male' WHEN upper(trim(gender, ' ')) IN ('FEMALE', 'F', 'P', 'PEREMPUAN') THEN 'Female' ELSE 'Unknown' END AS gender, COALESCE(NULLIF(translate(phone, '- .', ''), ''), 'Unknown') AS phone,
  COALESCE(upper(NULLIF(trim(branch_id, ' '), '')), 'UNKNOWN') AS branch_id, CASE WHEN upper(trim(vehicle_type, ' ')) IN ('MOTORCYCLE', 'MOTOR', 'SEPEDA MOTOR') THEN 'Motorcycle' WHEN upper(trim(vehicle_type, ' ')) IN ('CAR', 'MOBIL') THEN 'Car' WHEN upper(trim(vehicle_type, ' ')) IN ('VAN') THEN 'Van' WHEN upper(trim(vehicle_type, ' ')) IN ('TRUCK', 'TRUK') THEN 'Truck' ELSE 'Unknown' END AS vehicle_type,
  COALESCE(CASE WHEN regexp_matches(NULLIF(trim(hire_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(hire_date, ' '), ''), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(hire_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(hire_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(hire_date, ' '), ''), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(hire_date, ' '), ''), '%Y/%m/%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(hire_date, ' '), ''), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(NULLIF(trim(hire_date, ' '), ''), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(hire_date, ' '), ''), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(NULLIF(trim(hire_date, ' '), ''), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(hire_date, ' '), ''), '^[A-Za-z]{3} \d{1,2} \d{4}$') THEN CAST(try_strptime(NULLIF(trim(hire_date, ' '), ''), '%b %d %Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(hire_date, ' '), ''), '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN CAST(try_strptime(NULLIF(trim(hire_date, ' '), ''), '%b %d, %Y') AS DATE) END) AS hire_date, CASE WHEN upper(trim(employee_status, ' ')) IN ('PERMANENT', 'TETAP') THEN 'Permanent' WHEN upper(trim(employee_status, ' ')) IN ('CONTRACT', 'KONTRAK') THEN 'Contract' WHEN upper(trim(employee_status, ' ')) IN ('OUTSOURCED', 'OUTSOURCE') THEN 'Outsourced' ELSE 'Unknown' END AS employee_status,
  COALESCE(upper(trim(is_active, ' ')) IN ('YES', 'Y', 'ACTIVE', 'AKTIF', '1', 'TRUE'), false) AS is_active
FROM couriers WHERE NULLIF(trim(courier_id, ' '), '') IS NOT NULL)) WHERE rn = 1)
SELECT * FROM c UNION ALL SELECT 'UNKNOWN', 'Unknown Courier', 'Unknown', 'Unknown', 'UNKNOWN', 'Unknown', NULL, 'Unknown', false WHERE NOT EXISTS (SELECT 1 FROM c WHERE courier_id = 'UNKNOWN')
