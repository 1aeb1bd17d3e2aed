-- The refreshed department performance mart equals a recompute on employee_next.
SELECT dep.departmentName,
       COUNT(DISTINCT emp.employeeId) AS totalEmployees,
       CASE WHEN COUNT(rev.performanceScore) = 0 THEN NULL ELSE
         CAST(((CAST(SUM(rev.performanceScore) * 10 AS HUGEINT) * 200 + COUNT(rev.performanceScore) * 10)
               // (COUNT(rev.performanceScore) * 20)) / 100 AS DECIMAL(10,2)) END AS avgScore,
       COUNT(*) FILTER (WHERE rev.performanceScore < 5) AS low_Performers,
       COUNT(*) FILTER (WHERE rev.performanceScore >= 8) AS TOP_PERFORMERS
FROM department dep
LEFT JOIN employee_next emp ON dep.departmentName = emp.department
LEFT JOIN performance_review rev ON emp.employeeId = rev.employeeId
GROUP BY dep.departmentName
