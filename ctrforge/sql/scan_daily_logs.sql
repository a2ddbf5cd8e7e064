-- Log lines of the default scan range 2024-03-04 .. 2024-04-14, every column unchanged.
SELECT log_id, dt, source_file, line
FROM impression_log
WHERE dt BETWEEN DATE '2024-03-04' AND DATE '2024-04-14'
