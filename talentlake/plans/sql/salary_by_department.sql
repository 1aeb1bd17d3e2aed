-- Salary statistics of active staff per department, as role HR_ADMIN sees them.
SELECT department, COUNT(DISTINCT employeeId) AS headcount,
       CASE WHEN COUNT(salary) = 0 THEN NULL ELSE
         CAST(((CAST(SUM(salary) * 100 AS HUGEINT) * 200 + COUNT(salary) * 100)
               // (COUNT(salary) * 200)) / 100 AS DECIMAL(12,2)) END AS avg_salary,
       MIN(salary) AS min_salary, MAX(salary) AS max_salary
FROM employee
WHERE employeeStatus = 'ACTIVE'
GROUP BY department
