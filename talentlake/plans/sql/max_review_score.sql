-- Highest score among performance fact rows.
SELECT MAX(rev.performanceScore) AS max_score
FROM performance_review rev
JOIN employee emp ON rev.employeeId = emp.employeeId
JOIN department dep ON emp.department = dep.departmentName
