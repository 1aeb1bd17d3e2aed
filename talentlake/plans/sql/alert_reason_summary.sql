-- Alerts per stated reason: volume, people, open alerts, mean and maximum score.
SELECT alertReason, COUNT(*) AS n_alerts, COUNT(DISTINCT employeeId) AS n_employees,
       COUNT(*) FILTER (WHERE alertStatus = 'OPEN') AS open_alerts,
       CAST(((CAST(SUM(attritionScore) * 100 AS HUGEINT) * 200 + COUNT(attritionScore) * 100)
             // (COUNT(attritionScore) * 200)) / 100 AS DECIMAL(10,2)) AS avg_score,
       MAX(attritionScore) AS max_score
FROM attrition_alert
GROUP BY alertReason
