-- rejected shipments: raw rows that never reach the fact, with the reason (DuckDB).
SELECT upper(trim(shipment_id, ' ')) AS shipment_id, transaction_date AS raw_transaction_date, reason FROM (
  SELECT *, CASE WHEN NULLIF(trim(shipment_id, ' '), '') IS NULL THEN 'blank_shipment_id'
    WHEN NULLIF(trim(transaction_date, ' '), '') IS NULL THEN 'missing_transaction_date'
    WHEN COALESCE(CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%Y/%m/%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^[A-Za-z]{3} \d{1,2} \d{4}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%b %d %Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(transaction_date, ' '), ''), '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN CAST(try_strptime(NULLIF(trim(transaction_date, ' '), ''), '%b %d, %Y') AS DATE) END) IS NULL THEN 'invalid_transaction_date' END AS reason
  FROM shipments) WHERE reason IS NOT NULL
