SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(sum(CASE WHEN transaction_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_transaction_date,
  CAST(sum(CASE WHEN customer_id IS NULL OR customer_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_customer_id,
  CAST(sum(CASE WHEN service_code IS NULL OR service_code = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_service_code,
  CAST(sum(CASE WHEN package_id IS NULL OR package_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_package_id,
  CAST(sum(CASE WHEN payment_id IS NULL OR payment_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_payment_id,
  CAST(sum(CASE WHEN courier_id = 'UNKNOWN' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_courier,
  CAST(sum(CASE WHEN status_code = 'UNKNOWN' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_status,
  CAST(sum(CASE WHEN estimated_days IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_estimated_days,
  CAST(sum(CASE WHEN delay_days < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_delay_days,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS transformed_total_revenue
FROM clean_shipments
