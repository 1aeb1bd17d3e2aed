-- Each employee's most recent review by period, then highest reviewId, then score (NULL lowest).
SELECT employeeId, reviewId, reviewPeriod, performanceScore
FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY employeeId
           ORDER BY CASE WHEN regexp_full_match(reviewPeriod, 'Q[1-4]-[0-9]{4}')
                         THEN CAST(substr(reviewPeriod, 4, 4) AS INTEGER) * 10
                              + CAST(substr(reviewPeriod, 2, 1) AS INTEGER)
                         ELSE -1 END DESC,
                    reviewId DESC, performanceScore DESC NULLS LAST, reviewPeriod DESC NULLS LAST) AS rn
  FROM performance_review
  WHERE employeeId IS NOT NULL) t
WHERE rn = 1
