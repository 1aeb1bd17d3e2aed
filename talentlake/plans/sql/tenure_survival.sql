WITH seen AS (
    SELECT snapshotAt, employeeId, min(hireDate) AS hired
    FROM employee_snapshots WHERE employeeStatus = 'ACTIVE' GROUP BY ALL
), periods AS (
    SELECT a.snapshotAt, min(b.snapshotAt) AS later
    FROM (SELECT DISTINCT snapshotAt FROM employee_snapshots) a
    JOIN (SELECT DISTINCT snapshotAt FROM employee_snapshots) b ON b.snapshotAt > a.snapshotAt
    GROUP BY a.snapshotAt
), observed AS (
    SELECT date_diff('quarter', s.hired, CAST(s.snapshotAt AT TIME ZONE 'UTC' AS DATE)) AS tenure, n.employeeId IS NULL AS gone
    FROM seen s
    JOIN periods p ON p.snapshotAt = s.snapshotAt
    LEFT JOIN seen n ON n.snapshotAt = p.later AND n.employeeId = s.employeeId
    WHERE s.hired <= CAST(s.snapshotAt AT TIME ZONE 'UTC' AS DATE)
), rates AS (
    SELECT tenure, count(*) AS n, count(*) FILTER (gone) AS n_gone FROM observed GROUP BY tenure
)
SELECT CAST(r.tenure AS INTEGER) AS tenure_quarters, r.n AS n_at_risk, r.n_gone AS n_left,
       r.n_gone / r.n AS leave_rate, product(1 - e.n_gone / e.n) AS survival
FROM rates r JOIN rates e ON e.tenure <= r.tenure
GROUP BY r.tenure, r.n, r.n_gone
