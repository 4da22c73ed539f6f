-- Continuous futures price per commodity: the front delivery of each month, scaled at every roll.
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
m AS (
  SELECT Comm, tdate, make_date(Year, strpos('FGHJKMNQUVXZ', Mth_Code), 1) AS delivery_month,
         arg_max(Price, (time, archive, line_no, Price, Volume)) AS close, CAST(SUM(Volume) AS BIGINT) AS volume
  FROM u
  WHERE Contract_Type = 'F' AND length(Mth_Code) = 1 AND strpos('FGHJKMNQUVXZ', Mth_Code) > 0
  GROUP BY Comm, tdate, make_date(Year, strpos('FGHJKMNQUVXZ', Mth_Code), 1)
),
f AS (
  SELECT Comm, date_trunc('month', tdate) AS mon, MIN(delivery_month) AS delivery_month
  FROM m WHERE delivery_month > date_trunc('month', tdate) GROUP BY ALL
),
s AS (
  SELECT m.Comm, tdate, m.delivery_month, close,
         lag(m.delivery_month) OVER (PARTITION BY m.Comm ORDER BY tdate) AS before
  FROM m JOIN f ON m.Comm = f.Comm AND m.delivery_month = f.delivery_month AND date_trunc('month', tdate) = f.mon
),
r AS (
  SELECT s.Comm, s.tdate,
         COALESCE((SELECT arg_max(n.close / o.close, n.tdate) FROM m n JOIN m o ON n.Comm = o.Comm AND n.tdate = o.tdate
                   WHERE n.Comm = s.Comm AND n.delivery_month = s.delivery_month AND o.delivery_month = s.before
                     AND n.tdate < s.tdate), 1) AS ratio
  FROM s WHERE before <> delivery_month
)
SELECT Comm, CAST(tdate AS DATE) AS trade_date, delivery_month, close, COALESCE(before <> delivery_month, false) AS rolled,
       close * COALESCE((SELECT product(ratio) FROM r WHERE r.Comm = s.Comm AND r.tdate > s.tdate), 1) AS adjusted_close
FROM s
