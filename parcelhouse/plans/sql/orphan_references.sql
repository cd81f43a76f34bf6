WITH refs AS (
  SELECT 'customer' AS reference, customer_id AS id, 'customers' AS feed FROM clean_shipments
  UNION ALL SELECT 'origin_branch', origin_branch_id, 'branches' FROM clean_shipments
  UNION ALL SELECT 'destination_branch', destination_branch_id, 'branches' FROM clean_shipments
  UNION ALL SELECT 'service', service_code, 'services' FROM clean_shipments
  UNION ALL SELECT 'courier', courier_id, 'couriers' FROM clean_shipments
  UNION ALL SELECT 'package', package_id, 'packages' FROM clean_shipments
  UNION ALL SELECT 'payment', payment_id, 'payments' FROM clean_shipments),
masters AS (
  SELECT 'customers' AS feed, customer_id AS id FROM clean_customers
  UNION ALL SELECT 'branches', branch_id FROM clean_branches
  UNION ALL SELECT 'services', service_code FROM clean_services
  UNION ALL SELECT 'couriers', courier_id FROM clean_couriers
  UNION ALL SELECT 'packages', package_id FROM clean_packages
  UNION ALL SELECT 'payments', payment_id FROM clean_payments)
SELECT reference,
  CAST(count_if(id IS NOT NULL AND id <> '' AND NOT EXISTS (SELECT 1 FROM masters m WHERE m.feed = refs.feed AND m.id = refs.id)) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT CASE WHEN id IS NOT NULL AND id <> '' AND NOT EXISTS (SELECT 1 FROM masters m WHERE m.feed = refs.feed AND m.id = refs.id) THEN id END) AS BIGINT) AS orphan_ids,
  CAST(count_if(id IS NULL OR id = '') AS BIGINT) AS blank_rows
FROM refs GROUP BY reference
