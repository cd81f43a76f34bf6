-- clean customers: reference SQL (DuckDB) over the raw feed.
SELECT customer_id, customer_name, customer_type, gender, phone, email, city, province, registration_date, is_active FROM (SELECT *, row_number() OVER (PARTITION BY upper(customer_id), upper(customer_name), upper(customer_type), upper(gender), upper(phone), upper(email), upper(city), upper(province), registration_date, is_active ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST, customer_type NULLS FIRST, gender NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, city NULLS FIRST, province NULLS FIRST, registration_date NULLS FIRST, is_active NULLS FIRST) AS rn FROM (SELECT upper(trim(customer_id, ' ')) AS customer_id, COALESCE(upper(NULLIF(trim(customer_name, ' '), '')), 'Unknown') AS customer_name,
  CASE WHEN upper(trim(customer_type, ' ')) IN ('INDIVIDUAL', 'PERSONAL', 'PERORANGAN') THEN 'Individual' WHEN upper(trim(customer_type, ' ')) IN ('CORPORATE', 'COMPANY', 'PERUSAHAAN') THEN 'Corporate' WHEN upper(trim(customer_type, ' ')) IN ('MARKETPLACE SELLER', 'SELLER') THEN 'Marketplace Seller' WHEN upper(trim(customer_type, ' ')) IN ('E-COMMERCE PARTNER', 'ECOMMERCE PARTNER') THEN 'E-Commerce Partner' ELSE 'Unknown' END AS customer_type, CASE WHEN upper(trim(gender, ' ')) IN ('MALE', 'M', 'L', 'LAKI-LAKI') THEN 'Male' WHEN upper(trim(gender, ' ')) IN ('FEMALE', 'F', 'P', 'PEREMPUAN') THEN 'Female' ELSE 'Unknown' END AS gender,
  COALESCE(NULLIF(translate(phone, '- .', ''), ''), 'Unknown') AS phone, COALESCE(lower(NULLIF(trim(email, ' '), '')), 'Unknown') AS email,
  COALESCE(CASE WHEN upper(trim(city, ' ')) IN ('JKT PUSAT', 'JAKARTA-PUSAT', 'JAKARTA PUSAT') THEN 'Jakarta Pusat' WHEN upper(trim(city, ' ')) IN ('JKT', 'DKI JAKARTA') THEN 'Jakarta' END, NULLIF(trim(city, ' '), ''), 'Unknown') AS city, COALESCE(NULLIF(trim(province, ' '), ''), 'Unknown') AS province,
  COALESCE(CASE WHEN regexp_matches(NULLIF(trim(registration_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(registration_date, ' '), ''), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(registration_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(registration_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(registration_date, ' '), ''), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(registration_date, ' '), ''), '%Y/%m/%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(registration_date, ' '), ''), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(NULLIF(trim(registration_date, ' '), ''), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(registration_date, ' '), ''), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(NULLIF(trim(registration_date, ' '), ''), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(registration_date, ' '), ''), '^[A-Za-z]{3} \d{1,2} \d{4}$') THEN CAST(try_strptime(NULLIF(trim(registration_date, ' '), ''), '%b %d %Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(registration_date, ' '), ''), '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN CAST(try_strptime(NULLIF(trim(registration_date, ' '), ''), '%b %d, %Y') AS DATE) END) AS registration_date, COALESCE(upper(trim(status, ' ')) IN ('YES', 'Y', 'ACTIVE', 'AKTIF', '1', 'TRUE'), false) AS is_active
FROM customers WHERE NULLIF(trim(customer_id, ' '), '') IS NOT NULL)) WHERE rn = 1
