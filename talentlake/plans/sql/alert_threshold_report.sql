WITH people AS (
    SELECT DISTINCT employeeId,
           employeeId NOT IN (SELECT employeeId FROM employee_next WHERE employeeStatus = 'ACTIVE') AS gone,
           (SELECT max(attritionScore) FROM attrition_alert a WHERE a.employeeId = e.employeeId) AS score
    FROM employee e WHERE employeeStatus = 'ACTIVE'
), total AS (
    SELECT count(*) AS n, count(*) FILTER (gone) AS n_gone FROM people
)
SELECT t.score AS threshold, count(*) AS n_flagged, count(*) FILTER (p.gone) AS n_flagged_left,
       CAST(floor(count(*) FILTER (p.gone) * 1000 / count(*) + 0.5) / 10 AS DECIMAL(10, 1)) AS precision_pct,
       CAST(floor(count(*) FILTER (p.gone) * 1000 / nullif(any_value(total.n_gone), 0) + 0.5) / 10 AS DECIMAL(10, 1)) AS recall_pct,
       CAST(floor(any_value(total.n_gone) * 1000 / any_value(total.n) + 0.5) / 10 AS DECIMAL(10, 1)) AS overall_left_pct
FROM (SELECT DISTINCT score FROM people WHERE score IS NOT NULL) t
JOIN people p ON p.score >= t.score, total
GROUP BY t.score
