SELECT s.shipment_id, dc.customer_key, ob.branch_key AS origin_branch_key, db.branch_key AS destination_branch_key,
  ds.service_key, dr.courier_key, dp.package_key, dy.payment_key, dt.status_key,
  CAST((dc.customer_key IS NULL)::INT + (ob.branch_key IS NULL)::INT + (db.branch_key IS NULL)::INT
    + (ds.service_key IS NULL)::INT + (dr.courier_key IS NULL)::INT + (dp.package_key IS NULL)::INT
    + (dy.payment_key IS NULL)::INT + (dt.status_key IS NULL)::INT AS INTEGER) AS missing_keys
FROM clean_shipments s
LEFT JOIN dim_customer dc ON s.customer_id = dc.customer_id
LEFT JOIN dim_branch ob ON s.origin_branch_id = ob.branch_id
LEFT JOIN dim_branch db ON s.destination_branch_id = db.branch_id
LEFT JOIN dim_service ds ON s.service_code = ds.service_code
LEFT JOIN dim_courier dr ON s.courier_id = dr.courier_id
LEFT JOIN dim_package dp ON s.package_id = dp.package_id
LEFT JOIN dim_payment dy ON s.payment_id = dy.payment_id
LEFT JOIN dim_status dt ON s.status_code = dt.status_code
