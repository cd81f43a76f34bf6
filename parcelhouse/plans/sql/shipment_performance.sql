SELECT CAST(year(transaction_date) AS INTEGER) AS year_number, CAST(month(transaction_date) AS INTEGER) AS month_number,
  CAST(count(*) AS BIGINT) AS shipments,
  count_if(is_delivered) / count(*) AS delivered_rate, count_if(is_failed) / count(*) AS failed_rate,
  count_if(is_returned) / count(*) AS returned_rate, count_if(is_cancelled) / count(*) AS cancelled_rate
FROM fact GROUP BY 1, 2
