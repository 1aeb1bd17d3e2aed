-- Rows and largest surrogate key of each CORE table after a full build.
WITH facts_att AS (
  SELECT COUNT(*) AS n FROM attendance att JOIN employee emp ON att.employeeId = emp.employeeId
  JOIN employee emp_key ON att.employeeId = emp_key.employeeId JOIN department dep ON emp.department = dep.departmentName),
facts_rev AS (
  SELECT COUNT(*) AS n FROM performance_review rev JOIN employee emp ON rev.employeeId = emp.employeeId
  JOIN employee emp_key ON rev.employeeId = emp_key.employeeId JOIN department dep ON emp.department = dep.departmentName),
span AS (SELECT min(attendanceDate) AS lo, max(attendanceDate) AS hi FROM attendance)
SELECT 'dim_department' AS table_name, COUNT(*) AS row_count, CAST(NULLIF(COUNT(*), 0) AS BIGINT) AS max_key FROM department
UNION ALL SELECT 'dim_employee', COUNT(*), CAST(NULLIF(COUNT(*), 0) AS BIGINT) FROM employee
UNION ALL SELECT 'dim_date', COALESCE(date_diff('day', lo, hi) + 1, 0),
  CAST(year(hi) * 10000 + month(hi) * 100 + day(hi) AS BIGINT) FROM span
UNION ALL SELECT 'fact_attendance', n, CAST(NULLIF(n, 0) AS BIGINT) FROM facts_att
UNION ALL SELECT 'fact_performance', n, CAST(NULLIF(n, 0) AS BIGINT) FROM facts_rev
