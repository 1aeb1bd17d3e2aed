-- Review scores per hire-year cohort.
SELECT CAST(year(emp.hireDate) AS INTEGER) AS hire_year, COUNT(DISTINCT emp.employeeId) AS n_employees,
       COUNT(rev.performanceScore) AS n_reviews,
       CASE WHEN COUNT(rev.performanceScore) = 0 THEN NULL ELSE
         CAST(((CAST(SUM(rev.performanceScore) * 10 AS HUGEINT) * 200 + COUNT(rev.performanceScore) * 10)
               // (COUNT(rev.performanceScore) * 20)) / 100 AS DECIMAL(10,2)) END AS avg_score
FROM employee emp
JOIN performance_review rev ON emp.employeeId = rev.employeeId
WHERE emp.hireDate IS NOT NULL
GROUP BY year(emp.hireDate)
