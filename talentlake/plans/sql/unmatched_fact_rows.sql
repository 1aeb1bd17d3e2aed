-- Attendance and review rows that the star lookup drops, with the reason.
WITH matched AS (
  SELECT DISTINCT emp.employeeId FROM employee emp JOIN department dep ON emp.department = dep.departmentName),
known AS (SELECT DISTINCT employeeId FROM employee)
SELECT 'fact_attendance' AS fact_name, att.attendanceId AS source_id, att.employeeId,
       CASE WHEN k.employeeId IS NULL THEN 'NO_EMPLOYEE' ELSE 'NO_DEPARTMENT' END AS reason
FROM attendance att
LEFT JOIN matched m ON att.employeeId = m.employeeId
LEFT JOIN known k ON att.employeeId = k.employeeId
WHERE m.employeeId IS NULL
UNION ALL
SELECT 'fact_performance', rev.reviewId, rev.employeeId,
       CASE WHEN k.employeeId IS NULL THEN 'NO_EMPLOYEE' ELSE 'NO_DEPARTMENT' END
FROM performance_review rev
LEFT JOIN matched m ON rev.employeeId = m.employeeId
LEFT JOIN known k ON rev.employeeId = k.employeeId
WHERE m.employeeId IS NULL
