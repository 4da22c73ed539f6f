-- Put and call volume per commodity and day.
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
a AS (
  SELECT Comm, tdate,
         CAST(COALESCE(SUM(Volume) FILTER (WHERE Contract_Type = 'P'), 0) AS BIGINT) AS put_volume,
         CAST(COALESCE(SUM(Volume) FILTER (WHERE Contract_Type = 'C'), 0) AS BIGINT) AS call_volume,
         CAST(COUNT(*) FILTER (WHERE Contract_Type = 'P') AS BIGINT) AS put_trades,
         CAST(COUNT(*) FILTER (WHERE Contract_Type = 'C') AS BIGINT) AS call_trades
  FROM u WHERE Contract_Type IN ('P', 'C') GROUP BY Comm, tdate
),
result AS (
SELECT *, CASE WHEN call_volume <> 0 THEN put_volume / call_volume END AS ratio FROM a
)
SELECT * RENAME (tdate AS trade_date) FROM result
