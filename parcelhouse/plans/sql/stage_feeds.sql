SELECT 'shipments' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM shipments
UNION ALL SELECT 'customers', count(*) FROM customers UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'services', count(*) FROM services UNION ALL SELECT 'couriers', count(*) FROM couriers
UNION ALL SELECT 'packages', count(*) FROM packages UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'shipment_status', count(*) FROM shipment_status
