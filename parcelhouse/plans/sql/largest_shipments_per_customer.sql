SELECT c.customer_id, r.shipment_id, r.total_amount, r.amount_rank FROM (
  SELECT customer_key, shipment_id, total_amount,
    CAST(rank() OVER (PARTITION BY customer_key ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS amount_rank
  FROM fact WHERE customer_key IS NOT NULL) r
LEFT JOIN dim_customer c ON r.customer_key = c.customer_key
WHERE r.amount_rank <= 3
