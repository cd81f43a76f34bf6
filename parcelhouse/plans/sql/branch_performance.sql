SELECT role, b.branch_id, b.branch_name, CAST(count(*) AS BIGINT) AS shipments,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
  count_if(is_late) / NULLIF(count(delay_days), 0) AS late_rate
FROM (SELECT 'origin' AS role, origin_branch_key AS branch_key, total_amount, is_late, delay_days FROM fact
      UNION ALL SELECT 'destination', destination_branch_key, total_amount, is_late, delay_days FROM fact) f
LEFT JOIN dim_branch b ON f.branch_key = b.branch_key
GROUP BY role, f.branch_key, b.branch_id, b.branch_name
