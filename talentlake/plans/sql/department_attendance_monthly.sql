-- Monthly attendance per department over attendance x employee x department rows.
SELECT dep.departmentName, CAST(date_trunc('month', att.attendanceDate) AS DATE) AS attendanceMonth,
       COUNT(*) AS n_records, COUNT(DISTINCT att.employeeId) AS n_employees,
       COUNT(*) FILTER (WHERE att.attendanceStatus = 'PRESENT') AS presentDays,
       CAST(((CAST(COUNT(*) FILTER (WHERE att.attendanceStatus = 'PRESENT') AS HUGEINT) * 2000 + COUNT(*))
             // (COUNT(*) * 2)) / 10 AS DECIMAL(10,1)) AS attendanceRatePct,
       CASE WHEN COUNT(att.workingHours) = 0 THEN NULL ELSE
         CAST(((CAST(SUM(att.workingHours) * 100 AS HUGEINT) * 20 + COUNT(att.workingHours) * 100)
               // (COUNT(att.workingHours) * 200)) / 10 AS DECIMAL(10,1)) END AS avgWorkingHours
FROM attendance att
JOIN employee emp ON att.employeeId = emp.employeeId
JOIN department dep ON emp.department = dep.departmentName
WHERE att.attendanceDate IS NOT NULL
GROUP BY dep.departmentName, CAST(date_trunc('month', att.attendanceDate) AS DATE)
