-- Date dimension rows of the first week of 2025.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS dateKey, CAST(d AS DATE) AS fullDate
FROM (SELECT min(attendanceDate) AS lo, max(attendanceDate) AS hi FROM attendance) s,
     generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
WHERE s.lo IS NOT NULL AND CAST(d AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-07'
