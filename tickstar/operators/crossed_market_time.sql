-- Seconds with both quotes and with a crossed market, from the latest quotes standing after each message.
WITH d AS (SELECT DISTINCT * FROM ticks),
u AS (
  SELECT *,
         CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS DATE) AS tdate,
         CAST((Log_Time // 10000) * 3600 + ((Log_Time // 100) % 100) * 60 + Log_Time % 100 AS INTEGER) AS secs,
         CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
           + to_seconds((Log_Time // 10000) * 3600 + ((Log_Time // 100) % 100) * 60 + Log_Time % 100) AS time
  FROM d
  WHERE Msg_Code IN ('A', 'B', 'T')
    AND Comm IS NOT NULL AND Contract_Type IS NOT NULL AND Mth_Code IS NOT NULL
    AND Year IS NOT NULL AND Strike IS NOT NULL AND Price IS NOT NULL AND Volume IS NOT NULL
    AND Price > 0 AND Volume > 0
    AND Trade_Date BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND Log_Time BETWEEN 0 AND 235959 AND Log_Time % 100 < 60 AND (Log_Time // 100) % 100 < 60
),
m AS (SELECT DISTINCT Comm, Contract_Type, Mth_Code, Year, Strike, tdate, secs FROM u),
b AS (SELECT Comm, Contract_Type, Mth_Code, Year, Strike, tdate, secs, arg_max(Price, (archive, line_no, Price, Volume)) AS bid FROM u WHERE Msg_Code = 'B' GROUP BY ALL),
a AS (SELECT Comm, Contract_Type, Mth_Code, Year, Strike, tdate, secs, arg_max(Price, (archive, line_no, Price, Volume)) AS ask FROM u WHERE Msg_Code = 'A' GROUP BY ALL),
n AS (SELECT *, lead(secs) OVER (PARTITION BY Comm, Contract_Type, Mth_Code, Year, Strike, tdate ORDER BY secs) - secs AS lasts FROM m),
q AS (
  SELECT n.*, bid, ask
  FROM n ASOF LEFT JOIN b ON n.Comm = b.Comm AND n.Contract_Type = b.Contract_Type AND n.Mth_Code = b.Mth_Code AND n.Year = b.Year AND n.Strike = b.Strike AND n.tdate = b.tdate AND n.secs >= b.secs
         ASOF LEFT JOIN a ON n.Comm = a.Comm AND n.Contract_Type = a.Contract_Type AND n.Mth_Code = a.Mth_Code AND n.Year = a.Year AND n.Strike = a.Strike AND n.tdate = a.tdate AND n.secs >= a.secs
)
SELECT Comm, Contract_Type, Mth_Code, Year, Strike, tdate AS trade_date,
       CAST(COALESCE(SUM(lasts) FILTER (bid IS NOT NULL AND ask IS NOT NULL), 0) AS BIGINT) AS two_sided_seconds,
       CAST(COALESCE(SUM(lasts) FILTER (bid > ask), 0) AS BIGINT) AS crossed_seconds,
       SUM((ask - bid) * lasts) FILTER (bid <= ask) / SUM(lasts) FILTER (bid <= ask) AS avg_spread
FROM q GROUP BY ALL HAVING COUNT(COALESCE(bid, ask)) > 0
