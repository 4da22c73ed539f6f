-- Correlation of daily futures-VWAP returns for every commodity pair with 20+ common dates.
WITH d AS (SELECT DISTINCT * FROM ticks),
u AS (
  SELECT *,
         CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS DATE) AS tdate,
         CAST((Log_Time // 10000) * 3600 + ((Log_Time // 100) % 100) * 60 + Log_Time % 100 AS INTEGER) AS secs,
         CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
           + to_seconds((Log_Time // 10000) * 3600 + ((Log_Time // 100) % 100) * 60 + Log_Time % 100) AS time
  FROM d
  WHERE Msg_Code IN ('T')
    AND Comm IS NOT NULL AND Contract_Type IS NOT NULL AND Mth_Code IS NOT NULL
    AND Year IS NOT NULL AND Strike IS NOT NULL AND Price IS NOT NULL AND Volume IS NOT NULL
    AND Price > 0 AND Volume > 0
    AND Trade_Date BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND Log_Time BETWEEN 0 AND 235959 AND Log_Time % 100 < 60 AND (Log_Time // 100) % 100 < 60
),
v AS (SELECT Comm, tdate, SUM(Price * Volume) / SUM(Volume) AS vwap
      FROM u WHERE Contract_Type = 'F' GROUP BY Comm, tdate),
r AS (SELECT Comm, tdate, ln(vwap / lag(vwap) OVER (PARTITION BY Comm ORDER BY tdate)) AS r FROM v),
rr AS (SELECT * FROM r WHERE r IS NOT NULL),
p AS (SELECT a.Comm AS comm_a, b.Comm AS comm_b, a.r AS ra, b.r AS rb
      FROM rr a JOIN rr b ON a.tdate = b.tdate AND a.Comm < b.Comm)
SELECT comm_a, comm_b, CAST(COUNT(*) AS INTEGER) AS n,
       CASE WHEN MIN(ra) <> MAX(ra) AND MIN(rb) <> MAX(rb) THEN corr(ra, rb) END AS corr
FROM p GROUP BY comm_a, comm_b HAVING COUNT(*) >= 20
