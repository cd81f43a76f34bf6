SELECT f.shipment_id, p.payment_id, p.payment_status, f.total_amount, d.full_date AS delivery_date
FROM fact f JOIN dim_payment p ON f.payment_key = p.payment_key
LEFT JOIN dim_date d ON f.delivery_date_key = d.date_key
WHERE f.is_delivered AND p.is_cod AND p.payment_status <> 'Paid'
