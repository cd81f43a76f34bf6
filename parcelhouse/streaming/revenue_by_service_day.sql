-- revenue by service and day: running totals over every dated clean shipment.
SELECT transaction_date, service_code, CAST(count(*) AS BIGINT) AS shipments,
  CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, CAST(count_if(is_late) AS BIGINT) AS late_shipments
FROM clean_shipments WHERE transaction_date IS NOT NULL GROUP BY 1, 2
