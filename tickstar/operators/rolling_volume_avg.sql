-- Daily commodity volume and its average over the last 20 trading days.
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
v AS (SELECT Comm, tdate, CAST(SUM(Volume) AS BIGINT) AS volume FROM u GROUP BY Comm, tdate),
days AS (SELECT tdate, row_number() OVER (ORDER BY tdate) AS day_no FROM (SELECT DISTINCT tdate FROM v)),
n AS (SELECT v.*, days.day_no FROM v JOIN days USING (tdate)),
result AS (
SELECT a.Comm, a.tdate, a.volume,
       (SELECT SUM(b.volume) FROM n b WHERE b.Comm = a.Comm AND b.day_no BETWEEN a.day_no - 19 AND a.day_no)
         / least(a.day_no, 20) AS avg_20,
       CAST(least(a.day_no, 20) AS INTEGER) AS days_in_window
FROM n a
)
SELECT * RENAME (tdate AS trade_date) FROM result
