SELECT * FROM (
  SELECT 'customers' AS table_name, customer_id AS business_key, CAST(count(*) AS BIGINT) AS versions FROM clean_customers GROUP BY 2
  UNION ALL SELECT 'branches', branch_id, count(*) FROM clean_branches GROUP BY 2
  UNION ALL SELECT 'services', service_code, count(*) FROM clean_services GROUP BY 2
  UNION ALL SELECT 'couriers', courier_id, count(*) FROM clean_couriers GROUP BY 2
  UNION ALL SELECT 'packages', package_id, count(*) FROM clean_packages GROUP BY 2
  UNION ALL SELECT 'payments', payment_id, count(*) FROM clean_payments GROUP BY 2
  UNION ALL SELECT 'shipment_status', status_code, count(*) FROM clean_statuses GROUP BY 2)
WHERE versions > 1
