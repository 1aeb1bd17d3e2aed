-- Employee profile: employees in a known department with their highest-scoring alert.
WITH top_alert AS (
  SELECT employeeId, attritionScore, alertStatus
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY employeeId
                                     ORDER BY attritionScore DESC, alertId DESC, alertStatus DESC NULLS LAST) AS rn
        FROM attrition_alert) t
  WHERE rn = 1)
SELECT emp.employeeId, emp.employeeName, emp.designation, emp.salary, dep.departmentName, dep.location,
       top.attritionScore, top.alertStatus
FROM employee emp
JOIN department dep ON emp.department = dep.departmentName
LEFT JOIN top_alert top ON emp.employeeId = top.employeeId
