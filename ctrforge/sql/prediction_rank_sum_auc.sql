-- The project's rank-sum AUC per saved run: ranks from 0 by score, ties by pred_id.
WITH fields AS (
  SELECT pred_id, run_date, run_key, string_split(replace(replace(line, '[', ''), ']', ''), ',') AS x
  FROM prediction_lines
), parsed AS (
  SELECT pred_id, run_date, run_key,
         TRY_CAST(trim(x[1]) AS DOUBLE) AS label, TRY_CAST(trim(x[3]) AS DOUBLE) AS score
  FROM fields WHERE len(x) >= 3
), ok AS (
  SELECT * FROM parsed WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, run_key ORDER BY score, pred_id) - 1 AS r FROM ok
), agg AS (
  SELECT run_date, run_key,
         sum(CASE WHEN label > 0 THEN 1 ELSE 0 END)::BIGINT AS positives,
         sum(CASE WHEN label > 0 THEN 0 ELSE 1 END)::BIGINT AS negatives,
         sum(CASE WHEN label > 0 THEN r ELSE 0 END)::DOUBLE AS rank_sum
  FROM ranked GROUP BY run_date, run_key
)
SELECT run_date, run_key, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives::DOUBLE * negatives::DOUBLE) END AS auc
FROM agg
