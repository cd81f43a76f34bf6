SELECT CAST(count(*) AS BIGINT) AS total_fact_rows,
  CAST(sum(shipping_fee) AS DECIMAL(28,2)) AS total_shipping_fee,
  CAST(sum(insurance_fee) AS DECIMAL(28,2)) AS total_insurance_fee,
  CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM fact
