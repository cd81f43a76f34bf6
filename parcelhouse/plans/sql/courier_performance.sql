SELECT c.courier_id, c.courier_name, CAST(count(*) AS BIGINT) AS shipments,
  count_if(is_delivered) / count(*) AS delivered_rate,
  count_if(is_late) / NULLIF(count(delay_days), 0) AS late_rate,
  avg(delay_days) AS avg_delay_days
FROM fact f LEFT JOIN dim_courier c ON f.courier_key = c.courier_key
GROUP BY f.courier_key, c.courier_id, c.courier_name
