-- clean payments: reference SQL (DuckDB) over the raw feed.
SELECT payment_id, payment_method, payment_channel, COALESCE(bank_name, CASE payment_method WHEN 'Cash' THEN 'Not Applicable' WHEN 'COD' THEN 'Not Applicable' WHEN 'Bank Transfer' THEN 'Unknown Bank' WHEN 'Virtual Account' THEN 'Unknown Bank' WHEN 'E-Wallet' THEN 'Unknown E-Wallet' ELSE 'Unknown' END) AS bank_name, payment_date, payment_status, is_cod, refund_status FROM (SELECT payment_id, payment_method, payment_channel, bank_name, payment_date, payment_status, is_cod, refund_status FROM (SELECT *, row_number() OVER (PARTITION BY upper(payment_id), upper(payment_method), upper(payment_channel), upper(bank_name), payment_date, upper(payment_status), is_cod, upper(refund_status) ORDER BY payment_id NULLS FIRST, payment_method NULLS FIRST, payment_channel NULLS FIRST, bank_name NULLS FIRST, payment_date NULLS FIRST, payment_status NULLS FIRST, is_cod NULLS FIRST, refund_status NULLS FIRST) AS rn FROM (SELECT upper(trim(payment_id, ' ')) AS payment_id, CASE WHEN upper(trim(payment_method, ' ')) IN ('CASH', 'TUNAI') THEN 'Cash' WHEN upper(trim(payment_method, ' ')) IN ('BANK TRANSFER', 'TRANSFER') THEN 'Bank Transfer' WHEN upper(trim(payment_method, ' ')) IN ('E-WALLET', 'EWALLET', 'OVO', 'GOPAY', 'DANA') THEN 'E-Wallet' WHEN upper(trim(payment_method, ' ')) IN ('COD', 'CASH ON DELIVERY') THEN 'COD' WHEN upper(trim(payment_method, ' ')) IN ('VIRTUAL ACCOUNT', 'VA') THEN 'Virtual Account' WHEN upper(trim(payment_method, ' ')) IN ('CORPORATE BILLING') THEN 'Corporate Billing' ELSE 'Unknown' END AS payment_method,
  CASE WHEN upper(trim(payment_channel, ' ')) IN ('OUTLET', 'GERAI') THEN 'Outlet' WHEN upper(trim(payment_channel, ' ')) IN ('MOBILE APP', 'APP') THEN 'Mobile App' WHEN upper(trim(payment_channel, ' ')) IN ('WEBSITE') THEN 'Website' WHEN upper(trim(payment_channel, ' ')) IN ('MARKETPLACE') THEN 'Marketplace' WHEN upper(trim(payment_channel, ' ')) IN ('CORPORATE SYSTEM', 'CORPORATE') THEN 'Corporate System' ELSE 'Unknown' END AS payment_channel, upper(NULLIF(trim(bank_name, ' '), '')) AS bank_name,
  COALESCE(CASE WHEN regexp_matches(NULLIF(trim(payment_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(payment_date, ' '), ''), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(payment_date, ' '), ''), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(payment_date, ' '), ''), '%Y-%m-%d %H:%M:%S') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(payment_date, ' '), ''), '^\d{4}/\d{1,2}/\d{1,2}$') THEN CAST(try_strptime(NULLIF(trim(payment_date, ' '), ''), '%Y/%m/%d') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(payment_date, ' '), ''), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(NULLIF(trim(payment_date, ' '), ''), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(payment_date, ' '), ''), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(NULLIF(trim(payment_date, ' '), ''), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(payment_date, ' '), ''), '^[A-Za-z]{3} \d{1,2} \d{4}$') THEN CAST(try_strptime(NULLIF(trim(payment_date, ' '), ''), '%b %d %Y') AS DATE) END, CASE WHEN regexp_matches(NULLIF(trim(payment_date, ' '), ''), '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN CAST(try_strptime(NULLIF(trim(payment_date, ' '), ''), '%b %d, %Y') AS DATE) END) AS payment_date, CASE WHEN upper(trim(payment_status, ' ')) IN ('PAID', 'LUNAS') THEN 'Paid' WHEN upper(trim(payment_status, ' ')) IN ('UNPAID', 'BELUM BAYAR') THEN 'Unpaid' WHEN upper(trim(payment_status, ' ')) IN ('PENDING') THEN 'Pending' ELSE 'Unknown' END AS payment_status,
  COALESCE(upper(trim(is_cod, ' ')) IN ('YES', 'Y', 'ACTIVE', 'AKTIF', '1', 'TRUE'), false) AS is_cod, CASE WHEN upper(trim(refund_status, ' ')) IN ('REFUNDED', 'SUDAH REFUND') THEN 'Refunded' WHEN upper(trim(refund_status, ' ')) IN ('NOT REFUNDED', 'NO', 'N', 'TIDAK') THEN 'Not Refunded' ELSE 'Unknown' END AS refund_status
FROM payments WHERE NULLIF(trim(payment_id, ' '), '') IS NOT NULL)) WHERE rn = 1)
