-- late alerts: clean shipments delayed more than two days beyond their estimate.
SELECT shipment_id, service_code, transaction_date, delay_days FROM clean_shipments WHERE delay_days > 2
