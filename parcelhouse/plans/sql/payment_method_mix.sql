SELECT CAST(year(transaction_date) AS INTEGER) AS year_number, CAST(month(transaction_date) AS INTEGER) AS month_number,
  p.payment_method, CAST(count(*) AS BIGINT) AS shipments, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
  CAST(count(*) FILTER (WHERE p.is_cod) AS BIGINT) AS cod_shipments, CAST(count(*) FILTER (WHERE p.payment_status = 'Paid') AS BIGINT) AS paid_shipments
FROM fact f LEFT JOIN dim_payment p ON f.payment_key = p.payment_key
GROUP BY 1, 2, 3
