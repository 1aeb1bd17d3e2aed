WITH times AS (
    SELECT snapshotAt AS t0, lead(snapshotAt) OVER (ORDER BY snapshotAt) AS t1
    FROM (SELECT DISTINCT snapshotAt FROM employee_snapshots)
), active AS (
    SELECT DISTINCT snapshotAt AS t, employeeId AS id, department AS d
    FROM employee_snapshots WHERE employeeStatus = 'ACTIVE'
), before AS (SELECT t0, t1, id, d FROM active JOIN times ON t = t0 WHERE t1 IS NOT NULL),
after AS (SELECT t0, t1, id, d FROM active JOIN times ON t = t1),
moves AS (
    SELECT coalesce(b.t0, a.t0) AS t0, coalesce(b.t1, a.t1) AS t1, CASE WHEN b.id IS NULL THEN a.d ELSE b.d END AS d,
           b.id IS NOT NULL AS at_start, a.id IS NOT NULL AS at_end,
           (coalesce(b.t0, a.t0), coalesce(b.id, a.id)) IN (SELECT (t0, id) FROM before) AS was_here,
           (coalesce(b.t0, a.t0), coalesce(b.id, a.id)) IN (SELECT (t0, id) FROM after) AS stays
    FROM before b FULL JOIN after a ON b.t0 = a.t0 AND b.id = a.id AND b.d IS NOT DISTINCT FROM a.d
)
SELECT t0 AS from_snapshot, t1 AS to_snapshot, d AS department,
       count(*) FILTER (at_start) AS headcount_start,
       count(*) FILTER (at_end AND NOT was_here) AS joined,
       count(*) FILTER (at_end AND NOT at_start AND was_here) AS transferred_in,
       count(*) FILTER (at_start AND NOT stays) AS left_company,
       count(*) FILTER (at_start AND NOT at_end AND stays) AS transferred_out,
       count(*) FILTER (at_end) AS headcount_end
FROM moves GROUP BY t0, t1, d
