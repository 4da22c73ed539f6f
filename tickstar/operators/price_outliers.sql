-- Trades more than 10% away from the contract's median price that day.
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
m AS (SELECT Comm, Contract_Type, Mth_Code, Year, Strike, tdate, quantile_cont(Price, 0.5) AS median
      FROM u GROUP BY Comm, Contract_Type, Mth_Code, Year, Strike, tdate HAVING COUNT(*) >= 5)
SELECT u.archive, u.line_no, u.Comm, u.Contract_Type, u.Mth_Code, u.Year, u.Strike, u.time,
       u.Price AS price, m.median, (u.Price - m.median) / m.median AS deviation
FROM u JOIN m USING (Comm, Contract_Type, Mth_Code, Year, Strike, tdate)
WHERE abs(u.Price - m.median) / m.median > 0.10
