-- Realised volatility per contract and day from five-minute bucket closes.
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
b AS (SELECT Comm, Contract_Type, Mth_Code, Year, Strike, tdate, secs // 300 AS bucket, arg_max(Price, (time, archive, line_no, Price, Volume)) AS close
      FROM u GROUP BY Comm, Contract_Type, Mth_Code, Year, Strike, tdate, secs // 300),
r AS (SELECT Comm, Contract_Type, Mth_Code, Year, Strike, tdate,
             ln(close / lag(close) OVER (PARTITION BY Comm, Contract_Type, Mth_Code, Year, Strike, tdate ORDER BY bucket)) AS r
      FROM b),
result AS (
SELECT Comm, Contract_Type, Mth_Code, Year, Strike, tdate, CAST(COUNT(*) AS INTEGER) AS n_returns, sqrt(SUM(r * r)) AS realized_vol
FROM r WHERE r IS NOT NULL GROUP BY Comm, Contract_Type, Mth_Code, Year, Strike, tdate
)
SELECT * RENAME (tdate AS trade_date) FROM result
