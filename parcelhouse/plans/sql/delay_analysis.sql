SELECT d.service_code, f.delay_days, CAST(count(*) AS BIGINT) AS shipments
FROM fact f LEFT JOIN dim_service d ON f.service_key = d.service_key
GROUP BY d.service_code, f.delay_days
