-- Both refreshed marts: rows after the refresh and keys touched by the employee changes.
WITH old_rows AS (SELECT employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate
                  FROM employee),
new_rows AS (SELECT employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate
             FROM employee_next),
feed AS ((SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
         UNION ALL (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows))
SELECT 'dept_performance' AS mart_name, (SELECT COUNT(DISTINCT departmentName) + MAX(CASE WHEN departmentName IS NULL THEN 1 ELSE 0 END) FROM department) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT department FROM feed) t) AS touched_keys
UNION ALL
SELECT 'attrition_risk', (SELECT COUNT(*) FROM employee_next emp JOIN attrition_alert alr ON emp.employeeId = alr.employeeId),
       (SELECT COUNT(DISTINCT employeeId) FROM feed)
