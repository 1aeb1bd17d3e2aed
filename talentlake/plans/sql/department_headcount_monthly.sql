WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(attendanceDate)), date_trunc('month', max(attendanceDate)),
                                       INTERVAL 1 MONTH)) AS DATE) AS m
    FROM attendance
), names AS (SELECT DISTINCT departmentName FROM department)
SELECT departmentName, m AS headcountMonth,
       (SELECT count(DISTINCT employeeId) FROM employee
        WHERE department = departmentName AND employeeStatus = 'ACTIVE' AND hireDate < m + INTERVAL 1 MONTH) AS active_headcount
FROM names, months
