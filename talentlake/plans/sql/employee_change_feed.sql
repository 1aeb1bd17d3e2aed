-- Net row changes from employee to employee_next as multisets, updates flagged.
WITH old_rows AS (SELECT employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate
                  FROM employee),
new_rows AS (SELECT employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate
             FROM employee_next),
deleted AS (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows),
inserted AS (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows),
feed AS (SELECT *, 'DELETE' AS _action FROM deleted UNION ALL SELECT *, 'INSERT' FROM inserted),
updates AS (SELECT employeeId FROM feed GROUP BY employeeId HAVING COUNT(DISTINCT _action) = 2)
SELECT f.*, f.employeeId IN (SELECT employeeId FROM updates) AS _is_update
FROM feed f
