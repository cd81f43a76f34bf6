SELECT d.service_name, CAST(count(*) AS BIGINT) AS total_shipments,
  CAST(sum(f.shipping_fee) AS DECIMAL(28,2)) AS total_shipping_fee,
  CAST(sum(f.insurance_fee) AS DECIMAL(28,2)) AS total_insurance_fee,
  CAST(sum(f.discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
  CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS total_revenue,
  CAST(count_if(f.is_late) AS BIGINT) AS total_late_shipments
FROM fact f LEFT JOIN dim_service d ON f.service_key = d.service_key
GROUP BY d.service_name
