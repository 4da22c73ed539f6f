-- Prevailing bid, ask and spread at the end of every minute with quotes.
WITH d AS (SELECT DISTINCT * FROM ticks),
u AS (
  SELECT *,
         CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS DATE) AS tdate,
         CAST((Log_Time // 10000) * 3600 + ((Log_Time // 100) % 100) * 60 + Log_Time % 100 AS INTEGER) AS secs,
         CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
           + to_seconds((Log_Time // 10000) * 3600 + ((Log_Time // 100) % 100) * 60 + Log_Time % 100) AS time
  FROM d
  WHERE Msg_Code IN ('A', 'B')
    AND Comm IS NOT NULL AND Contract_Type IS NOT NULL AND Mth_Code IS NOT NULL
    AND Year IS NOT NULL AND Strike IS NOT NULL AND Price IS NOT NULL AND Volume IS NOT NULL
    AND Price > 0 AND Volume > 0
    AND Trade_Date BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND Log_Time BETWEEN 0 AND 235959 AND Log_Time % 100 < 60 AND (Log_Time // 100) % 100 < 60
),
m AS (SELECT DISTINCT Comm, Contract_Type, Mth_Code, Year, Strike, Trade_Date, date_trunc('minute', time) AS minute FROM u),
b AS (
  SELECT m.*, (SELECT arg_max(q.Price, (q.time, q.archive, q.line_no, q.Price, q.Volume)) FROM u q
               WHERE q.Msg_Code = 'B' AND q.Comm = m.Comm AND q.Contract_Type = m.Contract_Type
                 AND q.Mth_Code = m.Mth_Code AND q.Year = m.Year AND q.Strike = m.Strike
                 AND q.Trade_Date = m.Trade_Date AND q.time < m.minute + INTERVAL 1 MINUTE) AS bid,
              (SELECT arg_max(q.Price, (q.time, q.archive, q.line_no, q.Price, q.Volume)) FROM u q
               WHERE q.Msg_Code = 'A' AND q.Comm = m.Comm AND q.Contract_Type = m.Contract_Type
                 AND q.Mth_Code = m.Mth_Code AND q.Year = m.Year AND q.Strike = m.Strike
                 AND q.Trade_Date = m.Trade_Date AND q.time < m.minute + INTERVAL 1 MINUTE) AS ask
  FROM m
)
SELECT Comm, Contract_Type, Mth_Code, Year, Strike, minute, bid, ask, ask - bid AS spread, (ask + bid) / 2 AS mid, ask - bid < 0 AS crossed
FROM b
