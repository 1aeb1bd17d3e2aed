-- Department KPI over the literal department x employee x review x attendance join.
SELECT dep.departmentName,
       COUNT(DISTINCT emp.employeeId) AS total_employees,
       CASE WHEN COUNT(rev.performanceScore) = 0 THEN NULL ELSE
         CAST(((CAST(SUM(rev.performanceScore) * 10 AS HUGEINT) * 20 + COUNT(rev.performanceScore) * 10)
               // (COUNT(rev.performanceScore) * 20)) / 10 AS DECIMAL(10,1)) END AS avg_department_score,
       CASE WHEN COUNT(att.workingHours) = 0 THEN NULL ELSE
         CAST(((CAST(SUM(att.workingHours) * 100 AS HUGEINT) * 20 + COUNT(att.workingHours) * 100)
               // (COUNT(att.workingHours) * 200)) / 10 AS DECIMAL(10,1)) END AS avg_daily_hours
FROM department dep
LEFT JOIN employee emp ON dep.departmentName = emp.department
LEFT JOIN performance_review rev ON emp.employeeId = rev.employeeId
LEFT JOIN attendance att ON emp.employeeId = att.employeeId
GROUP BY dep.departmentName
