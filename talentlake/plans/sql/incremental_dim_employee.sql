-- Employee dimension after appending the inserted rows with continuing keys.
WITH old_rows AS (SELECT employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate
                  FROM employee),
new_rows AS (SELECT employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate
             FROM employee_next),
deleted AS (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows),
inserted AS (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows),
feed AS (SELECT *, 'DELETE' AS _action FROM deleted UNION ALL SELECT *, 'INSERT' FROM inserted),
base AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY employeeId, employeeName NULLS FIRST, email NULLS FIRST,
                                 designation NULLS FIRST, employeeStatus NULLS FIRST, salary NULLS FIRST,
                                 hireDate NULLS FIRST) AS BIGINT) AS employeeKey,
         employeeId, employeeName, email, designation, employeeStatus, salary, hireDate
  FROM employee),
appended AS (
  SELECT (SELECT COALESCE(MAX(employeeKey), 0) FROM base)
         + CAST(ROW_NUMBER() OVER (ORDER BY employeeId, employeeName NULLS FIRST, email NULLS FIRST,
                                   designation NULLS FIRST, employeeStatus NULLS FIRST, salary NULLS FIRST,
                                   hireDate NULLS FIRST) AS BIGINT) AS employeeKey,
         employeeId, employeeName, email, designation, employeeStatus, salary, hireDate
  FROM feed WHERE _action = 'INSERT')
SELECT * FROM base UNION ALL SELECT * FROM appended
