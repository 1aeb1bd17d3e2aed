-- Row counts of the five RAW tables.
SELECT 'DEPARTMENT' AS tableName, COUNT(*) AS rowCount FROM department
UNION ALL SELECT 'EMPLOYEE', COUNT(*) FROM employee
UNION ALL SELECT 'ATTENDANCE', COUNT(*) FROM attendance
UNION ALL SELECT 'PERFORMANCE_REVIEW', COUNT(*) FROM performance_review
UNION ALL SELECT 'ATTRITION_ALERT', COUNT(*) FROM attrition_alert
