SELECT f.shipment_id, s.service_code, f.package_weight, s.max_weight,
  CAST(f.package_weight - s.max_weight AS DECIMAL(11,2)) AS excess_weight
FROM fact f JOIN dim_service s ON f.service_key = s.service_key
WHERE f.package_weight IS NOT NULL AND s.max_weight IS NOT NULL AND f.package_weight > s.max_weight
