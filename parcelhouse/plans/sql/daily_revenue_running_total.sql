SELECT service_code, transaction_date, daily_shipments, daily_revenue,
  CAST(sum(daily_revenue) OVER (PARTITION BY service_code ORDER BY transaction_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM (SELECT s.service_code, f.transaction_date, CAST(count(*) AS BIGINT) AS daily_shipments,
        CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS daily_revenue
      FROM fact f LEFT JOIN dim_service s ON f.service_key = s.service_key GROUP BY 1, 2)
