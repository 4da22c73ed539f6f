-- Exact number of distinct contracts in any period of trading days.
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
c AS (SELECT DISTINCT tdate, Comm, Contract_Type, Mth_Code, Year, Strike FROM u),
days AS (SELECT DISTINCT tdate FROM u)
SELECT f.tdate AS first_day, l.tdate AS last_day, COUNT(DISTINCT (Comm, Contract_Type, Mth_Code, Year, Strike)) AS contracts
FROM days f JOIN days l ON f.tdate <= l.tdate JOIN c ON c.tdate BETWEEN f.tdate AND l.tdate
GROUP BY ALL
