WITH facts AS (
    SELECT employeeId, attendanceDate AS day, attendanceStatus = 'PRESENT' AS present, 1 AS is_attendance, NULL AS score
    FROM (SELECT DISTINCT * FROM attendance) WHERE attendanceDate IS NOT NULL
    UNION ALL
    SELECT employeeId, last_day(make_date(CAST(reviewPeriod[4:] AS INTEGER), 3 * CAST(reviewPeriod[2] AS INTEGER), 1)),
           NULL, 0, performanceScore
    FROM (SELECT DISTINCT * FROM performance_review) WHERE regexp_full_match(reviewPeriod, 'Q[1-4]-[0-9]{4}')
), placed AS (
    SELECT f.*, (SELECT max(snapshotAt) FROM (SELECT DISTINCT snapshotAt FROM employee_snapshots) s
                 WHERE CAST(s.snapshotAt AS DATE) <= d.day) AS taken
    FROM facts f JOIN (SELECT DISTINCT day FROM facts) d ON d.day = f.day
), homes AS (
    SELECT snapshotAt, employeeId,
           CASE WHEN count(DISTINCT coalesce('=' || department, '')) = 1 THEN min(department) END AS department
    FROM employee_snapshots GROUP BY ALL
)
SELECT CAST(date_trunc('quarter', p.day) AS DATE) AS quarter_start, h.department, CAST(sum(is_attendance) AS BIGINT) AS n_attendance,
       CAST(floor(count(*) FILTER (present) * 1000 / nullif(sum(is_attendance), 0) + 0.5) / 10 AS DECIMAL(10, 1)) AS attendanceRatePct,
       CAST(sum(1 - is_attendance) AS BIGINT) AS n_reviews,
       CAST(floor(CAST(sum(score) * 100 AS BIGINT) / nullif(count(score), 0) + 0.5) / 100 AS DECIMAL(10, 2)) AS avg_score
FROM placed p LEFT JOIN homes h ON h.snapshotAt = p.taken AND h.employeeId = p.employeeId
GROUP BY ALL
