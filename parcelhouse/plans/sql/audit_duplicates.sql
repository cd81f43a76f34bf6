SELECT CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT shipment_id) AS BIGINT) AS distinct_shipments,
  CAST(count(*) - count(DISTINCT shipment_id) AS BIGINT) AS duplicate_shipment_rows,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM fact
