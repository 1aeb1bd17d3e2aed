-- Repeated natural ids and orphan references in the RAW tables.
SELECT 'dup_department_id' AS check_name, CAST(departmentId AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM department WHERE departmentId IS NOT NULL GROUP BY departmentId HAVING COUNT(*) > 1
UNION ALL SELECT 'dup_employee_id', CAST(employeeId AS VARCHAR), COUNT(*)
FROM employee WHERE employeeId IS NOT NULL GROUP BY employeeId HAVING COUNT(*) > 1
UNION ALL SELECT 'dup_attendance_id', CAST(attendanceId AS VARCHAR), COUNT(*)
FROM attendance WHERE attendanceId IS NOT NULL GROUP BY attendanceId HAVING COUNT(*) > 1
UNION ALL SELECT 'dup_review_id', CAST(reviewId AS VARCHAR), COUNT(*)
FROM performance_review WHERE reviewId IS NOT NULL GROUP BY reviewId HAVING COUNT(*) > 1
UNION ALL SELECT 'dup_alert_id', CAST(alertId AS VARCHAR), COUNT(*)
FROM attrition_alert WHERE alertId IS NOT NULL GROUP BY alertId HAVING COUNT(*) > 1
UNION ALL SELECT 'orphan_attendance_employee', CAST(employeeId AS VARCHAR), COUNT(*)
FROM attendance WHERE employeeId IS NOT NULL AND employeeId NOT IN (SELECT employeeId FROM employee)
GROUP BY employeeId
UNION ALL SELECT 'orphan_review_employee', CAST(employeeId AS VARCHAR), COUNT(*)
FROM performance_review WHERE employeeId IS NOT NULL AND employeeId NOT IN (SELECT employeeId FROM employee)
GROUP BY employeeId
UNION ALL SELECT 'orphan_alert_employee', CAST(employeeId AS VARCHAR), COUNT(*)
FROM attrition_alert WHERE employeeId IS NOT NULL AND employeeId NOT IN (SELECT employeeId FROM employee)
GROUP BY employeeId
UNION ALL SELECT 'orphan_employee_department', department, COUNT(*)
FROM employee WHERE department IS NOT NULL
  AND department NOT IN (SELECT departmentName FROM department WHERE departmentName IS NOT NULL)
GROUP BY department
