-- Employee dimension: every row without department, employeeKey 1..n in employeeId order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY employeeId, employeeName NULLS FIRST, email NULLS FIRST,
                               designation NULLS FIRST, employeeStatus NULLS FIRST, salary NULLS FIRST,
                               hireDate NULLS FIRST) AS BIGINT) AS employeeKey,
       employeeId, employeeName, email, designation, employeeStatus, salary, hireDate
FROM employee
