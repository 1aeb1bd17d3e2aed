-- Department KPI with plain means: scores over department x employee x review rows,
-- hours over department x employee x attendance rows.
WITH names AS (SELECT DISTINCT departmentName FROM department),
heads AS (
  SELECT dep.departmentName, COUNT(DISTINCT emp.employeeId) AS total_employees
  FROM department dep LEFT JOIN employee emp ON dep.departmentName = emp.department
  GROUP BY dep.departmentName),
scores AS (
  SELECT dep.departmentName, SUM(rev.performanceScore) AS s, COUNT(rev.performanceScore) AS c
  FROM department dep JOIN employee emp ON dep.departmentName = emp.department
  JOIN performance_review rev ON emp.employeeId = rev.employeeId
  GROUP BY dep.departmentName),
hours AS (
  SELECT dep.departmentName, SUM(att.workingHours) AS s, COUNT(att.workingHours) AS c
  FROM department dep JOIN employee emp ON dep.departmentName = emp.department
  JOIN attendance att ON emp.employeeId = att.employeeId
  GROUP BY dep.departmentName)
SELECT h.departmentName, h.total_employees,
       CASE WHEN COALESCE(sc.c, 0) = 0 THEN NULL ELSE
         CAST(((CAST(sc.s * 10 AS HUGEINT) * 20 + sc.c * 10) // (sc.c * 20)) / 10 AS DECIMAL(10,1)) END
         AS avg_department_score,
       CASE WHEN COALESCE(ho.c, 0) = 0 THEN NULL ELSE
         CAST(((CAST(ho.s * 100 AS HUGEINT) * 20 + ho.c * 100) // (ho.c * 200)) / 10 AS DECIMAL(10,1)) END
         AS avg_daily_hours
FROM heads h
LEFT JOIN scores sc ON h.departmentName IS NOT DISTINCT FROM sc.departmentName
LEFT JOIN hours ho ON h.departmentName IS NOT DISTINCT FROM ho.departmentName
