-- Active employees whose top alert scores at least 50 and whose latest review scores below 5.
WITH active AS (SELECT DISTINCT employeeId FROM employee WHERE employeeStatus = 'ACTIVE'),
top_alert AS (
  SELECT employeeId, attritionScore
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY employeeId ORDER BY attritionScore DESC, alertId DESC) AS rn
        FROM attrition_alert) t WHERE rn = 1),
latest AS (
  SELECT employeeId, reviewPeriod, performanceScore
  FROM (SELECT *, ROW_NUMBER() OVER (
               PARTITION BY employeeId
               ORDER BY CASE WHEN regexp_full_match(reviewPeriod, 'Q[1-4]-[0-9]{4}')
                             THEN CAST(substr(reviewPeriod, 4, 4) AS INTEGER) * 10
                                  + CAST(substr(reviewPeriod, 2, 1) AS INTEGER)
                             ELSE -1 END DESC,
                        reviewId DESC, performanceScore DESC NULLS LAST, reviewPeriod DESC NULLS LAST) AS rn
        FROM performance_review WHERE employeeId IS NOT NULL) t WHERE rn = 1)
SELECT act.employeeId, t.attritionScore AS top_alert_score, l.performanceScore AS latest_score,
       l.reviewPeriod AS latest_period
FROM active act
JOIN top_alert t ON act.employeeId = t.employeeId
JOIN latest l ON act.employeeId = l.employeeId
WHERE t.attritionScore >= 50 AND l.performanceScore IS NOT NULL AND l.performanceScore < 5.0
