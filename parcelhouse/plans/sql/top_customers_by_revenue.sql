SELECT customer_id, customer_name, revenue, shipments, revenue_rank FROM (
  SELECT c.customer_id, c.customer_name, r.revenue, r.shipments,
    CAST(rank() OVER (ORDER BY r.revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
  FROM (SELECT customer_key, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, CAST(count(*) AS BIGINT) AS shipments
        FROM fact WHERE customer_key IS NOT NULL GROUP BY customer_key) r
  LEFT JOIN dim_customer c ON r.customer_key = c.customer_key)
WHERE revenue_rank <= 100
