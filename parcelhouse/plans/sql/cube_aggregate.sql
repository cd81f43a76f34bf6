SELECT CAST(GROUPING(year_number, service_code, origin_region) AS INTEGER) AS grouping_level,
  year_number, service_code, origin_region, CAST(count(*) AS BIGINT) AS shipments,
  CAST(count_if(is_delivered) AS BIGINT) AS delivered_shipments, CAST(count_if(is_late) AS BIGINT) AS late_shipments,
  CAST(sum(shipping_fee) AS DECIMAL(28,2)) AS total_shipping_fee,
  CAST(sum(insurance_fee) AS DECIMAL(28,2)) AS total_insurance_fee,
  CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM (SELECT f.*, CAST(year(f.transaction_date) AS INTEGER) AS year_number, s.service_code, b.region AS origin_region
      FROM fact f LEFT JOIN dim_service s ON f.service_key = s.service_key
      LEFT JOIN dim_branch b ON f.origin_branch_key = b.branch_key)
GROUP BY CUBE (year_number, service_code, origin_region)
