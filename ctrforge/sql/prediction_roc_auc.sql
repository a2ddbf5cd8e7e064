-- Tie-aware ROC AUC per saved run from '[label,[p0,p1]]' prediction lines.
WITH fields AS (
  SELECT run_date, run_key, string_split(replace(replace(line, '[', ''), ']', ''), ',') AS x
  FROM prediction_lines
), parsed AS (
  SELECT run_date, run_key,
         TRY_CAST(trim(x[1]) AS DOUBLE) AS label, TRY_CAST(trim(x[3]) AS DOUBLE) AS score
  FROM fields WHERE len(x) >= 3
), ok AS (
  SELECT * FROM parsed WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), levels AS (
  SELECT run_date, run_key, score,
         sum(CASE WHEN label > 0 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN label > 0 THEN 0 ELSE 1 END) AS n
  FROM ok GROUP BY run_date, run_key, score
), cum AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY run_date, run_key ORDER BY score
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM levels
)
SELECT run_date, run_key, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (below + 0.5 * n)) / (sum(p)::DOUBLE * sum(n)::DOUBLE) END AS auc
FROM cum GROUP BY run_date, run_key
