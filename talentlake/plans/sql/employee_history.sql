WITH times AS (
    SELECT snapshotAt, row_number() OVER (ORDER BY snapshotAt) AS place, lead(snapshotAt) OVER (ORDER BY snapshotAt) AS later
    FROM (SELECT DISTINCT snapshotAt FROM employee_snapshots)
), held AS (
    SELECT DISTINCT s.* EXCLUDE (snapshotAt), t.* FROM employee_snapshots s JOIN times t USING (snapshotAt)
), begun AS (
    SELECT *, place - lag(place, 1, -1) OVER versions <> 1 AS is_start
    FROM held WINDOW versions AS (PARTITION BY employeeId, employeeName, email, department, designation, employeeStatus,
                                               salary, hireDate ORDER BY place)
), numbered AS (
    SELECT *, sum(CAST(is_start AS INT)) OVER (PARTITION BY employeeId, employeeName, email, department, designation,
                                                            employeeStatus, salary, hireDate ORDER BY place) AS run
    FROM begun
)
SELECT employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate,
       min(snapshotAt) AS valid_from, arg_max_null(later, place) AS valid_to
FROM numbered
GROUP BY employeeId, employeeName, email, department, designation, employeeStatus, salary, hireDate, run
