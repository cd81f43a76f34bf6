-- star tables: the dimensions and fact a full load builds, as DuckDB CTEs over the clean CTEs.
-- Dimensions keep, per business key, the row that sorts first by the other columns (NULLs
-- first) and number keys in business-key order; the fact joins every dated clean shipment
-- to each clean package row of its id (at least one row) and to the dimensions by id.
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS FIRST, customer_type NULLS FIRST,
      gender NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, city NULLS FIRST, province NULLS FIRST,
      registration_date NULLS FIRST, is_active NULLS FIRST) AS rn FROM clean_customers) WHERE rn = 1),
dim_branch AS (
  SELECT row_number() OVER (ORDER BY branch_id) AS branch_key, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY branch_name NULLS FIRST, branch_type NULLS FIRST,
      address NULLS FIRST, city NULLS FIRST, province NULLS FIRST, region NULLS FIRST, manager_name NULLS FIRST,
      opening_date NULLS FIRST, is_active NULLS FIRST) AS rn FROM clean_branches) WHERE rn = 1),
dim_service AS (
  SELECT row_number() OVER (ORDER BY service_code) AS service_key, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY service_code ORDER BY service_name NULLS FIRST,
      service_category NULLS FIRST, delivery_estimation NULLS FIRST, max_weight NULLS FIRST,
      is_cod_available NULLS FIRST, is_active NULLS FIRST) AS rn FROM clean_services) WHERE rn = 1),
dim_courier AS (
  SELECT row_number() OVER (ORDER BY courier_id) AS courier_key, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY courier_name NULLS FIRST, gender NULLS FIRST,
      phone NULLS FIRST, branch_id NULLS FIRST, vehicle_type NULLS FIRST, hire_date NULLS FIRST,
      employee_status NULLS FIRST, is_active NULLS FIRST) AS rn FROM clean_couriers) WHERE rn = 1),
dim_package AS (
  SELECT row_number() OVER (ORDER BY package_id) AS package_key, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY package_type NULLS FIRST,
      package_category NULLS FIRST, weight NULLS FIRST, weight_category NULLS FIRST, length_cm NULLS FIRST,
      width_cm NULLS FIRST, height_cm NULLS FIRST, volume_cm3 NULLS FIRST, is_fragile NULLS FIRST,
      is_insured NULLS FIRST, item_description NULLS FIRST) AS rn FROM clean_packages) WHERE rn = 1),
dim_payment AS (
  SELECT row_number() OVER (ORDER BY payment_id) AS payment_key, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY payment_method NULLS FIRST,
      payment_channel NULLS FIRST, bank_name NULLS FIRST, payment_date NULLS FIRST, payment_status NULLS FIRST,
      is_cod NULLS FIRST, refund_status NULLS FIRST) AS rn FROM clean_payments) WHERE rn = 1),
dim_status AS (
  SELECT row_number() OVER (ORDER BY status_code) AS status_key, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_code ORDER BY status_name NULLS FIRST,
      status_category NULLS FIRST, status_description NULLS FIRST) AS rn FROM clean_statuses) WHERE rn = 1),
observed_dates AS (
  SELECT DISTINCT d AS full_date FROM (
    SELECT transaction_date AS d FROM clean_shipments UNION ALL SELECT pickup_date FROM clean_shipments
    UNION ALL SELECT delivery_date FROM clean_shipments UNION ALL SELECT registration_date FROM clean_customers
    UNION ALL SELECT opening_date FROM clean_branches UNION ALL SELECT hire_date FROM clean_couriers
    UNION ALL SELECT payment_date FROM clean_payments) WHERE d IS NOT NULL),
dim_date AS (
  SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key, full_date,
    CAST(day(full_date) AS INTEGER) AS day_number, dayname(full_date) AS day_name,
    CAST(month(full_date) AS INTEGER) AS month_number, monthname(full_date) AS month_name,
    CAST(quarter(full_date) AS INTEGER) AS quarter_number, CAST(year(full_date) AS INTEGER) AS year_number,
    dayofweek(full_date) IN (0, 6) AS is_weekend
  FROM observed_dates),
fact AS (
  SELECT s.shipment_id, s.awb_number,
    CAST(year(s.transaction_date) * 10000 + month(s.transaction_date) * 100 + day(s.transaction_date) AS INTEGER) AS transaction_date_key,
    CAST(year(s.pickup_date) * 10000 + month(s.pickup_date) * 100 + day(s.pickup_date) AS INTEGER) AS pickup_date_key,
    CAST(year(s.delivery_date) * 10000 + month(s.delivery_date) * 100 + day(s.delivery_date) AS INTEGER) AS delivery_date_key,
    dc.customer_key, ob.branch_key AS origin_branch_key, db.branch_key AS destination_branch_key, ds.service_key,
    dr.courier_key, dp.package_key, dy.payment_key, dt.status_key, 1 AS total_shipment,
    s.estimated_days, s.actual_days, s.delay_days, p.weight AS package_weight, s.shipping_fee, s.insurance_fee,
    s.discount_amount, s.total_amount, s.is_delivered, s.is_late, s.is_failed, s.is_returned, s.is_cancelled,
    s.transaction_date
  FROM clean_shipments s
  LEFT JOIN clean_packages p ON s.package_id = p.package_id
  LEFT JOIN dim_customer dc ON s.customer_id = dc.customer_id
  LEFT JOIN dim_branch ob ON s.origin_branch_id = ob.branch_id
  LEFT JOIN dim_branch db ON s.destination_branch_id = db.branch_id
  LEFT JOIN dim_service ds ON s.service_code = ds.service_code
  LEFT JOIN dim_courier dr ON s.courier_id = dr.courier_id
  LEFT JOIN dim_package dp ON s.package_id = dp.package_id
  LEFT JOIN dim_payment dy ON s.payment_id = dy.payment_id
  LEFT JOIN dim_status dt ON s.status_code = dt.status_code
  WHERE s.transaction_date IS NOT NULL)
