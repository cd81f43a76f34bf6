SELECT o.region AS origin_region, d.region AS destination_region, CAST(count(*) AS BIGINT) AS shipments,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
  sum(delay_days) / NULLIF(count(delay_days), 0) AS avg_delay_days,
  count_if(is_late) / NULLIF(count(delay_days), 0) AS late_rate
FROM fact f LEFT JOIN dim_branch o ON f.origin_branch_key = o.branch_key
LEFT JOIN dim_branch d ON f.destination_branch_key = d.branch_key
GROUP BY 1, 2
