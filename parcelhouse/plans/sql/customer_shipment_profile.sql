SELECT c.customer_id, c.customer_name, c.customer_type, CAST(count(*) AS BIGINT) AS shipments,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, CAST(count_if(is_late) AS BIGINT) AS late_shipments,
  min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
  CAST(count(DISTINCT service_key) AS BIGINT) AS distinct_services
FROM fact f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.customer_id, c.customer_name, c.customer_type
