WITH cm AS (SELECT DISTINCT customer_key, year(transaction_date) * 100 + month(transaction_date) AS m
            FROM fact WHERE customer_key IS NOT NULL),
first AS (SELECT customer_key, min(m) AS m FROM cm GROUP BY customer_key),
months AS (SELECT year(transaction_date) * 100 + month(transaction_date) AS m, count(*) AS shipments FROM fact GROUP BY 1)
SELECT CAST(months.m // 100 AS INTEGER) AS year_number, CAST(months.m % 100 AS INTEGER) AS month_number,
  CAST(months.shipments AS BIGINT) AS shipments,
  CAST((SELECT count(*) FROM cm WHERE cm.m = months.m) AS BIGINT) AS active_customers,
  CAST((SELECT count(*) FROM first WHERE first.m = months.m) AS BIGINT) AS new_customers
FROM months
