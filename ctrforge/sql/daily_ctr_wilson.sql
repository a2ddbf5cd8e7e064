-- Impressions, clicks, click rate and Wilson bounds (z = 1.96) per day directory,
-- over lines with two tabs and a label of exactly '0' or '1'.
WITH parsed AS (
  SELECT dt,
         CASE split_part(line, chr(9), 1) WHEN '1' THEN 1 WHEN '0' THEN 0 END AS label
  FROM impression_log
  WHERE length(line) - length(replace(line, chr(9), '')) >= 2
), agg AS (
  SELECT dt, count(*)::BIGINT AS impressions, sum(label)::BIGINT AS clicks
  FROM parsed WHERE label IS NOT NULL GROUP BY dt
), rate AS (
  SELECT *, clicks::DOUBLE / impressions::DOUBLE AS ctr, 1.96 * 1.96 AS z2 FROM agg
)
SELECT dt, impressions, clicks, ctr,
       greatest(0.0, least(ctr, (ctr + z2 / (2 * impressions) - 1.96 * sqrt((ctr * (1 - ctr) + z2 / (4 * impressions)) / impressions)) / (1 + z2 / impressions))) AS lower,
       least(1.0, greatest(ctr, (ctr + z2 / (2 * impressions) + 1.96 * sqrt((ctr * (1 - ctr) + z2 / (4 * impressions)) / impressions)) / (1 + z2 / impressions))) AS upper
FROM rate
