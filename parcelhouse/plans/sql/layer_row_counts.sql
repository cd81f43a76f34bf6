SELECT 'stg_shipments' AS table_name, CAST(count(*) AS BIGINT) AS total_rows FROM shipments
UNION ALL SELECT 'stg_customers', count(*) FROM customers UNION ALL SELECT 'stg_branches', count(*) FROM branches
UNION ALL SELECT 'stg_services', count(*) FROM services UNION ALL SELECT 'stg_couriers', count(*) FROM couriers
UNION ALL SELECT 'stg_packages', count(*) FROM packages UNION ALL SELECT 'stg_payments', count(*) FROM payments
UNION ALL SELECT 'stg_shipment_status', count(*) FROM shipment_status
UNION ALL SELECT 'clean_shipments', count(*) FROM clean_shipments UNION ALL SELECT 'clean_customers', count(*) FROM clean_customers
UNION ALL SELECT 'clean_branches', count(*) FROM clean_branches UNION ALL SELECT 'clean_services', count(*) FROM clean_services
UNION ALL SELECT 'clean_couriers', count(*) FROM clean_couriers UNION ALL SELECT 'clean_packages', count(*) FROM clean_packages
UNION ALL SELECT 'clean_payments', count(*) FROM clean_payments UNION ALL SELECT 'clean_shipment_status', count(*) FROM clean_statuses
UNION ALL SELECT 'dim_date', count(*) FROM dim_date UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_branch', count(*) FROM dim_branch UNION ALL SELECT 'dim_service', count(*) FROM dim_service
UNION ALL SELECT 'dim_courier', count(*) FROM dim_courier UNION ALL SELECT 'dim_package', count(*) FROM dim_package
UNION ALL SELECT 'dim_payment', count(*) FROM dim_payment UNION ALL SELECT 'dim_status', count(*) FROM dim_status
UNION ALL SELECT 'fact_shipment', count(*) FROM fact
