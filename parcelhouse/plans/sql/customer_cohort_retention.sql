WITH cm AS (SELECT DISTINCT customer_key, year(transaction_date) * 100 + month(transaction_date) AS m
            FROM fact WHERE customer_key IS NOT NULL),
first AS (SELECT customer_key, min(m) AS cohort FROM cm GROUP BY customer_key),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT CAST(f.cohort AS INTEGER) AS cohort_month,
  CAST((cm.m // 100 * 12 + cm.m % 100) - (f.cohort // 100 * 12 + f.cohort % 100) AS INTEGER) AS months_since,
  CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers
FROM cm JOIN first f ON cm.customer_key = f.customer_key JOIN sizes s ON s.cohort = f.cohort
GROUP BY 1, 2, 3
