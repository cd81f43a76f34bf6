-- clean shipments: reference SQL (DuckDB) over the raw feed.
SELECT shipment_id, awb_number, transaction_date, pickup_date, delivery_date, customer_id,
  origin_branch_id, destination_branch_id, service_code, courier_id, package_id, payment_id, status_code, status_name,
  estimated_days, actual_days,
  CAST(CASE WHEN actual_days > estimated_days THEN actual_days - estimated_days WHEN actual_days <= estimated_days THEN 0 END AS INTEGER) AS delay_days,
  shipping_fee, insurance_fee, discount_amount,
  TRY_CAST(shipping_fee + insurance_fee - discount_amount AS DECIMAL(18,2)) AS total_amount,
  status_code = 'DLV' AS is_delivered,
  COALESCE(actual_days > estimated_days, false) AS is_late,
  status_code = 'FAIL' AS is_failed, status_code = 'RTR' AS is_returned, status_code = 'CANCEL' AS is_cancelled
FROM (
  SELECT *, COALESCE(raw_estimated_days, CASE service_code WHEN 'SDS' THEN 0 WHEN 'EXP' THEN 1 WHEN 'REG' THEN 3 WHEN 'COD' THEN 3 WHEN 'ECO' THEN 5 WHEN 'CARGO' THEN 6 WHEN 'TRK' THEN 7 END) AS estimated_days FROM (
    SELECT upper(trim(shipment_id, ' ')) AS shipment_id, upper(trim(awb_number, ' ')) AS awb_number,
      COALESCE(CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%Y/%m/%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^[A-Za-z]{3} \d{1,2} \d{4}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%b %d %Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%b %d, %Y') AS DATE) END) AS transaction_date, COALESCE(CASE WHEN regexp_matches(NULLIF(trim(pickup_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(pickup_date, ' '), ''), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(pickup_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(pickup_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(pickup_date, ' '), ''), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(pickup_date, ' '), ''), '%Y/%m/%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(pickup_date, ' '), ''), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(NULLIF(trim(pickup_date, ' '), ''), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(pickup_date, ' '), ''), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(NULLIF(trim(pickup_date, ' '), ''), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(pickup_date, ' '), ''), '^[A-Za-z]{3} \d{1,2} \d{4}$') THEN CAST(try_strptime(NULLIF(trim(pickup_date, ' '), ''), '%b %d %Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(pickup_date, ' '), ''), '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN CAST(try_strptime(NULLIF(trim(pickup_date, ' '), ''), '%b %d, %Y') AS DATE) END) AS pickup_date,
      COALESCE(CASE WHEN regexp_matches(NULLIF(trim(delivery_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(delivery_date, ' '), ''), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(delivery_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(delivery_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(delivery_date, ' '), ''), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(delivery_date, ' '), ''), '%Y/%m/%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(delivery_date, ' '), ''), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(NULLIF(trim(delivery_date, ' '), ''), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(delivery_date, ' '), ''), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(NULLIF(trim(delivery_date, ' '), ''), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(delivery_date, ' '), ''), '^[A-Za-z]{3} \d{1,2} \d{4}$') THEN CAST(try_strptime(NULLIF(trim(delivery_date, ' '), ''), '%b %d %Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(delivery_date, ' '), ''), '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN CAST(try_strptime(NULLIF(trim(delivery_date, ' '), ''), '%b %d, %Y') AS DATE) END) AS delivery_date, upper(trim(customer_id, ' ')) AS customer_id,
      upper(trim(origin_branch_id, ' ')) AS origin_branch_id, upper(trim(destination_branch_id, ' ')) AS destination_branch_id,
      upper(trim(service_code, ' ')) AS service_code, COALESCE(upper(NULLIF(trim(courier_id, ' '), '')), 'UNKNOWN') AS courier_id,
      upper(trim(package_id, ' ')) AS package_id, upper(trim(payment_id, ' ')) AS payment_id,
      CASE WHEN upper(trim(status_code, ' ')) IN ('DLV', 'TERKIRIM', 'SAMPAI', 'DELIVERED') THEN 'DLV' WHEN upper(trim(status_code, ' ')) IN ('ONP', 'DALAM PERJALANAN', 'ON_PROCESS', 'ON PROCESS') THEN 'ONP' WHEN upper(trim(status_code, ' ')) IN ('TRN', 'TRANSIT', 'IN TRANSIT') THEN 'TRN' WHEN upper(trim(status_code, ' ')) IN ('OFD', 'ANTAR KE PENERIMA', 'OUT FOR DELIVERY') THEN 'OFD' WHEN upper(trim(status_code, ' ')) IN ('FAIL', 'GAGAL', 'FAILED') THEN 'FAIL' WHEN upper(trim(status_code, ' ')) IN ('RTR', 'RETUR', 'RETURNED') THEN 'RTR' WHEN upper(trim(status_code, ' ')) IN ('CANCEL', 'BATAL', 'CANCELLED') THEN 'CANCEL' ELSE 'UNKNOWN' END AS status_code, CASE WHEN upper(trim(status_code, ' ')) IN ('DLV', 'TERKIRIM', 'SAMPAI', 'DELIVERED') THEN 'Delivered' WHEN upper(trim(status_code, ' ')) IN ('ONP', 'DALAM PERJALANAN', 'ON_PROCESS', 'ON PROCESS') THEN 'On Process' WHEN upper(trim(status_code, ' ')) IN ('TRN', 'TRANSIT', 'IN TRANSIT') THEN 'In Transit' WHEN upper(trim(status_code, ' ')) IN ('OFD', 'ANTAR KE PENERIMA', 'OUT FOR DELIVERY') THEN 'Out For Delivery' WHEN upper(trim(status_code, ' ')) IN ('FAIL', 'GAGAL', 'FAILED') THEN 'Failed' WHEN upper(trim(status_code, ' ')) IN ('RTR', 'RETUR', 'RETURNED') THEN 'Returned' WHEN upper(trim(status_code, ' ')) IN ('CANCEL', 'BATAL', 'CANCELLED') THEN 'Cancelled' ELSE 'Unknown' END AS status_name,
      CASE WHEN regexp_matches(NULLIF(trim(estimated_days, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(NULLIF(trim(estimated_days, ' '), '') AS INTEGER) END AS raw_estimated_days, CASE WHEN regexp_matches(NULLIF(trim(actual_days, ' '), ''), '^[+-]?[0-9]+$') THEN TRY_CAST(NULLIF(trim(actual_days, ' '), '') AS INTEGER) END AS actual_days,
      CAST(COALESCE(CASE WHEN regexp_matches(regexp_replace(regexp_replace(shipping_fee, 'rp', '', 'gi'), '[., ]', '', 'g'), '^[+-]?[0-9]{1,16}$') THEN CAST(regexp_replace(regexp_replace(shipping_fee, 'rp', '', 'gi'), '[., ]', '', 'g') AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS shipping_fee,
      CAST(COALESCE(CASE WHEN regexp_matches(regexp_replace(regexp_replace(insurance_fee, 'rp', '', 'gi'), '[., ]', '', 'g'), '^[+-]?[0-9]{1,16}$') THEN CAST(regexp_replace(regexp_replace(insurance_fee, 'rp', '', 'gi'), '[., ]', '', 'g') AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS insurance_fee,
      CAST(COALESCE(CASE WHEN regexp_matches(regexp_replace(regexp_replace(discount_amount, 'rp', '', 'gi'), '[., ]', '', 'g'), '^[+-]?[0-9]{1,16}$') THEN CAST(regexp_replace(regexp_replace(discount_amount, 'rp', '', 'gi'), '[., ]', '', 'g') AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS discount_amount
    FROM shipments WHERE NULLIF(trim(shipment_id, ' '), '') IS NOT NULL
  )
)
