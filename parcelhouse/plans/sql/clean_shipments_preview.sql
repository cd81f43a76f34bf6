SELECT shipment_id, transaction_date, service_code, status_code, total_amount, is_late
FROM clean_shipments ORDER BY shipment_id LIMIT 20
