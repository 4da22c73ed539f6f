-- Every trade with the latest bid and ask of its contract at or before its time that day.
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
q AS (SELECT * FROM u WHERE Msg_Code IN ('A', 'B')),
t AS (SELECT * FROM u WHERE Msg_Code = 'T'),
bid AS (
  SELECT t.archive, t.line_no, arg_max(q.Price, (q.time, q.archive, q.line_no, q.Price, q.Volume)) AS bid,
         MAX(q.time) AS bid_time
  FROM t JOIN q ON q.Msg_Code = 'B' AND q.Comm = t.Comm AND q.Contract_Type = t.Contract_Type
    AND q.Mth_Code = t.Mth_Code AND q.Year = t.Year AND q.Strike = t.Strike
    AND q.Trade_Date = t.Trade_Date AND q.time <= t.time
  GROUP BY t.archive, t.line_no, t.Comm, t.Contract_Type, t.Mth_Code, t.Year, t.Strike, t.time, t.Price, t.Volume
),
ask AS (
  SELECT t.archive, t.line_no, arg_max(q.Price, (q.time, q.archive, q.line_no, q.Price, q.Volume)) AS ask,
         MAX(q.time) AS ask_time
  FROM t JOIN q ON q.Msg_Code = 'A' AND q.Comm = t.Comm AND q.Contract_Type = t.Contract_Type
    AND q.Mth_Code = t.Mth_Code AND q.Year = t.Year AND q.Strike = t.Strike
    AND q.Trade_Date = t.Trade_Date AND q.time <= t.time
  GROUP BY t.archive, t.line_no, t.Comm, t.Contract_Type, t.Mth_Code, t.Year, t.Strike, t.time, t.Price, t.Volume
)
SELECT t.archive, t.line_no, t.Comm, t.Contract_Type, t.Mth_Code, t.Year, t.Strike, t.time,
       t.Price AS price, bid.bid, ask.ask, bid.bid_time, ask.ask_time
FROM t
LEFT JOIN (SELECT DISTINCT * FROM bid) bid USING (archive, line_no)
LEFT JOIN (SELECT DISTINCT * FROM ask) ask USING (archive, line_no)
