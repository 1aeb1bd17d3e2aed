-- Per employee and quarter: distinct absent weekdays and the longest run of consecutive absent weekdays.
WITH absent AS (
  SELECT DISTINCT employeeId, attendanceDate AS d
  FROM attendance
  WHERE attendanceStatus = 'ABSENT' AND employeeId IS NOT NULL AND attendanceDate IS NOT NULL),
numbered AS (
  SELECT employeeId, CAST(date_trunc('quarter', d) AS DATE) AS quarterStart,
         (date_diff('day', DATE '1970-01-05', d) // 7) * 5 + (date_diff('day', DATE '1970-01-05', d) % 7) AS workday,
         date_diff('day', DATE '1970-01-05', d) % 7 AS dow
  FROM absent),
islands AS (
  SELECT employeeId, quarterStart,
         workday - ROW_NUMBER() OVER (PARTITION BY employeeId, quarterStart ORDER BY workday) AS island
  FROM numbered WHERE dow < 5),
runs AS (SELECT employeeId, quarterStart, island, COUNT(*) AS run FROM islands GROUP BY ALL)
SELECT employeeId, quarterStart, CAST(SUM(run) AS BIGINT) AS absentDays, MAX(run) AS longestStreak
FROM runs GROUP BY employeeId, quarterStart
