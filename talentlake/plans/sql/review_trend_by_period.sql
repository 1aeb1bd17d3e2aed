-- Review volume and mean score per Qn-YYYY period with its time order.
WITH g AS (
  SELECT reviewPeriod,
         CAST(substr(reviewPeriod, 4, 4) AS INTEGER) AS period_year,
         CAST(substr(reviewPeriod, 2, 1) AS INTEGER) AS period_quarter,
         COUNT(*) AS n_reviews, COUNT(performanceScore) AS n_scored,
         CASE WHEN COUNT(performanceScore) = 0 THEN NULL ELSE
           CAST(((CAST(SUM(performanceScore) * 10 AS HUGEINT) * 200 + COUNT(performanceScore) * 10)
                 // (COUNT(performanceScore) * 20)) / 100 AS DECIMAL(10,2)) END AS avg_score
  FROM performance_review
  WHERE regexp_full_match(reviewPeriod, 'Q[1-4]-[0-9]{4}')
  GROUP BY reviewPeriod)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY period_year, period_quarter) AS INTEGER) AS period_order
FROM g
