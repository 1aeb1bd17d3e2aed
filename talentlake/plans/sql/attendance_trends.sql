-- Monthly attendance per employee row: present, absent, half days, mean hours, attendance rate.
SELECT emp.employeeId, emp.employeeName, emp.department,
       CAST(date_trunc('month', att.attendanceDate) AS DATE) AS attendanceMonth,
       COUNT(*) FILTER (WHERE att.attendanceStatus = 'PRESENT') AS presentDays,
       COUNT(*) FILTER (WHERE att.attendanceStatus = 'ABSENT') AS absentDays,
       COUNT(*) FILTER (WHERE att.attendanceStatus = 'HALF_DAY') AS halfDays,
       CASE WHEN COUNT(att.workingHours) = 0 THEN NULL ELSE
         CAST(((CAST(SUM(att.workingHours) * 100 AS HUGEINT) * 20 + COUNT(att.workingHours) * 100)
               // (COUNT(att.workingHours) * 200)) / 10 AS DECIMAL(10,1)) END AS avgWorkingHours,
       CAST(((CAST(COUNT(*) FILTER (WHERE att.attendanceStatus = 'PRESENT') AS HUGEINT) * 2000 + COUNT(*))
             // (COUNT(*) * 2)) / 10 AS DECIMAL(10,1)) AS attendanceRatePct
FROM attendance att
JOIN employee emp ON att.employeeId = emp.employeeId
GROUP BY emp.employeeId, emp.employeeName, emp.department, CAST(date_trunc('month', att.attendanceDate) AS DATE)
