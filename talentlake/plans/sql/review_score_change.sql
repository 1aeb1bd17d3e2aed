-- Per employee and scored period: mean score (half up, 2 decimals) and its change since the previous period.
WITH per AS (
  SELECT employeeId, reviewPeriod,
         CAST(substr(reviewPeriod, 4, 4) AS INTEGER) * 10 + CAST(substr(reviewPeriod, 2, 1) AS INTEGER) AS rnk,
         COUNT(performanceScore) AS n_reviews,
         CAST(((CAST(SUM(performanceScore) * 10 AS HUGEINT) * 200 + COUNT(performanceScore) * 10)
               // (COUNT(performanceScore) * 20)) / 100 AS DECIMAL(10,2)) AS avg_score
  FROM performance_review
  WHERE employeeId IS NOT NULL AND regexp_full_match(reviewPeriod, 'Q[1-4]-[0-9]{4}')
    AND performanceScore IS NOT NULL
  GROUP BY employeeId, reviewPeriod)
SELECT employeeId, reviewPeriod, n_reviews, avg_score,
       LAG(reviewPeriod) OVER (PARTITION BY employeeId ORDER BY rnk) AS previous_period,
       LAG(avg_score) OVER (PARTITION BY employeeId ORDER BY rnk) AS previous_avg_score,
       CAST(avg_score - LAG(avg_score) OVER (PARTITION BY employeeId ORDER BY rnk) AS DECIMAL(10,2)) AS score_change
FROM per
