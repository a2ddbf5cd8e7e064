-- Rows of the default run date's window (2024-04-14; 30 train days, 1 test day), by directory day.
SELECT log_id, dt,
       CASE WHEN dt >= DATE '2024-04-14' THEN 'test' ELSE 'train' END AS split,
       line
FROM impression_log
WHERE dt BETWEEN DATE '2024-03-15' AND DATE '2024-04-14'
