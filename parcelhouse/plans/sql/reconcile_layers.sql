SELECT (SELECT CAST(count(*) AS BIGINT) FROM shipments) AS total_raw_shipments,
  (SELECT CAST(count(*) AS BIGINT) FROM clean_shipments) AS total_transformed_shipments,
  (SELECT CAST(count(*) AS BIGINT) FROM fact) AS total_loaded_fact_shipments
