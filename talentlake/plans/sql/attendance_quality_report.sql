-- Attendance rows with each defect, all seven issues.
SELECT 'null_employee' AS issue, COUNT(*) FILTER (WHERE employeeId IS NULL) AS n_rows FROM attendance
UNION ALL SELECT 'unknown_employee', COUNT(*) FILTER (WHERE employeeId IS NOT NULL
  AND employeeId NOT IN (SELECT employeeId FROM employee)) FROM attendance
UNION ALL SELECT 'null_date', COUNT(*) FILTER (WHERE attendanceDate IS NULL) FROM attendance
UNION ALL SELECT 'unknown_status', COUNT(*) FILTER (WHERE attendanceStatus IS NULL
  OR attendanceStatus NOT IN ('PRESENT', 'ABSENT', 'HALF_DAY')) FROM attendance
UNION ALL SELECT 'null_hours', COUNT(*) FILTER (WHERE workingHours IS NULL) FROM attendance
UNION ALL SELECT 'hours_over_24', COUNT(*) FILTER (WHERE workingHours > 24) FROM attendance
UNION ALL SELECT 'repeated_id', COUNT(*) FILTER (WHERE attendanceId IN
  (SELECT attendanceId FROM attendance GROUP BY attendanceId HAVING COUNT(*) > 1)) FROM attendance
