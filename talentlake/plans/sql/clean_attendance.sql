WITH once AS (SELECT DISTINCT * FROM attendance)
SELECT once.*,
       CASE WHEN count(*) OVER (PARTITION BY attendanceId) > 1 THEN 'CONFLICTING_ID'
            WHEN employeeId IS NULL OR employeeId NOT IN (SELECT employeeId FROM employee) THEN 'NO_EMPLOYEE'
            WHEN attendanceDate IS NULL THEN 'NO_DATE'
            WHEN workingHours < 0 OR workingHours > 24 THEN 'IMPOSSIBLE_HOURS' END AS reason
FROM once
