SELECT p.weight_category, p.package_type, CAST(count(*) AS BIGINT) AS shipments,
  avg(f.package_weight) AS avg_package_weight, CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS revenue
FROM fact f LEFT JOIN dim_package p ON f.package_key = p.package_key
GROUP BY 1, 2
