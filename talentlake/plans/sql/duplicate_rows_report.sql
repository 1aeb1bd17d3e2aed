-- Repeated rows and repeated or conflicting ids per RAW table (NULL equal to NULL).
WITH d AS (SELECT departmentId AS id, COUNT(*) AS copies FROM department
           GROUP BY departmentId, departmentName, location, managerName),
e AS (SELECT employeeId AS id, COUNT(*) AS copies FROM employee
      GROUP BY employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate),
a AS (SELECT attendanceId AS id, COUNT(*) AS copies FROM attendance
      GROUP BY attendanceId, employeeId, attendanceDate, attendanceStatus, workingHours),
r AS (SELECT reviewId AS id, COUNT(*) AS copies FROM performance_review
      GROUP BY reviewId, employeeId, reviewPeriod, performanceScore, feedback),
al AS (SELECT alertId AS id, COUNT(*) AS copies FROM attrition_alert
       GROUP BY alertId, employeeId, attritionScore, alertReason, alertStatus),
all_rows AS (
  SELECT 'department' AS table_name, * FROM d UNION ALL SELECT 'employee', * FROM e
  UNION ALL SELECT 'attendance', * FROM a UNION ALL SELECT 'performance_review', * FROM r
  UNION ALL SELECT 'attrition_alert', * FROM al),
per_id AS (
  SELECT table_name, id, COUNT(*) AS versions, SUM(copies) AS n FROM all_rows GROUP BY table_name, id),
row_stats AS (
  SELECT table_name, COUNT(*) FILTER (WHERE copies > 1) AS repeated_rows,
         COALESCE(SUM(copies - 1) FILTER (WHERE copies > 1), 0) AS extra_copies
  FROM all_rows GROUP BY table_name),
id_stats AS (
  SELECT table_name, COUNT(*) FILTER (WHERE n > 1) AS repeated_ids,
         COUNT(*) FILTER (WHERE versions > 1) AS conflicting_ids
  FROM per_id GROUP BY table_name)
SELECT r.table_name, r.repeated_rows, CAST(r.extra_copies AS BIGINT) AS extra_copies, i.repeated_ids,
       i.conflicting_ids
FROM row_stats r JOIN id_stats i ON r.table_name = i.table_name
