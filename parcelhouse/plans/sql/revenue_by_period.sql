SELECT CAST(year(transaction_date) AS INTEGER) AS year_number, CAST(quarter(transaction_date) AS INTEGER) AS quarter_number,
  CAST(month(transaction_date) AS INTEGER) AS month_number, CAST(count(*) AS BIGINT) AS shipments,
  CAST(sum(shipping_fee) AS DECIMAL(28,2)) AS total_shipping_fee,
  CAST(sum(insurance_fee) AS DECIMAL(28,2)) AS total_insurance_fee,
  CAST(sum(discount_amount) AS DECIMAL(28,2)) AS total_discount_amount,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM fact GROUP BY ROLLUP (1, 2, 3)
