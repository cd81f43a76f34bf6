SELECT 'shipments' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM clean_shipments
UNION ALL SELECT 'customers', count(*) FROM clean_customers UNION ALL SELECT 'branches', count(*) FROM clean_branches
UNION ALL SELECT 'services', count(*) FROM clean_services UNION ALL SELECT 'couriers', count(*) FROM clean_couriers
UNION ALL SELECT 'packages', count(*) FROM clean_packages UNION ALL SELECT 'payments', count(*) FROM clean_payments
UNION ALL SELECT 'shipment_status', count(*) FROM clean_statuses
