SELECT
  CAST(sum(CASE WHEN transaction_date_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_transaction_date_key,
  CAST(sum(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customer_key,
  CAST(sum(CASE WHEN origin_branch_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_origin_branch_key,
  CAST(sum(CASE WHEN destination_branch_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_destination_branch_key,
  CAST(sum(CASE WHEN service_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_service_key,
  CAST(sum(CASE WHEN courier_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_courier_key,
  CAST(sum(CASE WHEN package_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_package_key,
  CAST(sum(CASE WHEN payment_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_payment_key,
  CAST(sum(CASE WHEN status_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_status_key,
  CAST(sum(CASE WHEN delay_days < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_delay_days
FROM fact
