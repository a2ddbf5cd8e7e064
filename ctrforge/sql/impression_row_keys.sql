-- Every log row numbered within its group of identical (dt, line).
SELECT dt, line,
       CAST(row_number() OVER (PARTITION BY dt, line ORDER BY log_id) AS INTEGER) AS occurrence,
       CAST(count(*) OVER (PARTITION BY dt, line) AS INTEGER) AS n_identical
FROM impression_log
