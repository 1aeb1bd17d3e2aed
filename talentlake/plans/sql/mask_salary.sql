-- RAW employee as role HR_ANALYST sees it: salary masked to NULL.
SELECT employeeId, employeeName, email, department, designation, employeeStatus,
       CAST(NULL AS DECIMAL(10,2)) AS salary, hireDate
FROM employee
