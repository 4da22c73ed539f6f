-- Longest gap between consecutive distinct trade times per commodity and day.
WITH d AS (SELECT DISTINCT * FROM ticks),
t AS (
  SELECT Comm, CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS DATE) AS tdate,
         CAST((Log_Time // 10000) * 3600 + ((Log_Time // 100) % 100) * 60 + Log_Time % 100 AS INTEGER) AS secs
  FROM d
  WHERE Msg_Code = 'T' AND Comm IS NOT NULL
    AND Trade_Date BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND Log_Time BETWEEN 0 AND 235959 AND Log_Time % 100 < 60 AND (Log_Time // 100) % 100 < 60
),
s AS (SELECT Comm, tdate, secs, COUNT(*) AS n FROM t GROUP BY ALL),
g AS (SELECT *, secs - lag(secs) OVER (PARTITION BY Comm, tdate ORDER BY secs) AS gap,
             lag(secs) OVER (PARTITION BY Comm, tdate ORDER BY secs) AS prev FROM s),
a AS (SELECT Comm, tdate, SUM(n) AS trades, COUNT(*) AS times, MAX(gap) AS max_gap,
             arg_max(prev, (gap, -prev)) AS start FROM g GROUP BY Comm, tdate),
result AS (
SELECT Comm, tdate, CAST(trades AS BIGINT) AS trades, CAST(max_gap AS INTEGER) AS max_gap_seconds,
       lpad(CAST(start // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((start // 60) % 60 AS VARCHAR), 2, '0')
         || ':' || lpad(CAST(start % 60 AS VARCHAR), 2, '0') AS gap_start
FROM a WHERE times >= 2
)
SELECT * RENAME (tdate AS trade_date) FROM result
