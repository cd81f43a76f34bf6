SELECT c.customer_id, CAST(g.previous_month AS INTEGER) AS previous_month, CAST(g.month AS INTEGER) AS return_month,
  CAST(g.gap AS INTEGER) AS gap_months
FROM (
  SELECT customer_key, month, previous_month,
    (month // 100 * 12 + month % 100) - (previous_month // 100 * 12 + previous_month % 100) AS gap
  FROM (SELECT customer_key, month, lag(month) OVER (PARTITION BY customer_key ORDER BY month) AS previous_month
        FROM (SELECT DISTINCT customer_key, year(transaction_date) * 100 + month(transaction_date) AS month
              FROM fact WHERE customer_key IS NOT NULL))
  WHERE previous_month IS NOT NULL) g
LEFT JOIN dim_customer c ON g.customer_key = c.customer_key
WHERE g.gap >= 3
