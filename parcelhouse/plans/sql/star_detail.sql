SELECT f.shipment_id, f.awb_number, d.full_date AS transaction_date, c.customer_name, o.branch_name AS origin_branch,
  t.branch_name AS destination_branch, s.service_name, r.courier_name, p.package_type, y.payment_method,
  st.status_name, f.shipping_fee, f.total_amount, f.is_late
FROM fact f
LEFT JOIN dim_date d ON f.transaction_date_key = d.date_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_branch o ON f.origin_branch_key = o.branch_key
LEFT JOIN dim_branch t ON f.destination_branch_key = t.branch_key
LEFT JOIN dim_service s ON f.service_key = s.service_key
LEFT JOIN dim_courier r ON f.courier_key = r.courier_key
LEFT JOIN dim_package p ON f.package_key = p.package_key
LEFT JOIN dim_payment y ON f.payment_key = y.payment_key
LEFT JOIN dim_status st ON f.status_key = st.status_key
