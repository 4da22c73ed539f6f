-- Spread paid, price impact and what the other side earned, by the quotes at each trade and five minutes later.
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
t AS (SELECT *, row_number() OVER () AS n FROM u WHERE Msg_Code = 'T'),
b AS (SELECT Comm, Contract_Type, Mth_Code, Year, Strike, Trade_Date, time, arg_max(Price, (archive, line_no, Price, Volume)) AS bid FROM u WHERE Msg_Code = 'B' GROUP BY ALL),
a AS (SELECT Comm, Contract_Type, Mth_Code, Year, Strike, Trade_Date, time, arg_max(Price, (archive, line_no, Price, Volume)) AS ask FROM u WHERE Msg_Code = 'A' GROUP BY ALL),
e AS (
  SELECT t.n, arg_max(p.Price, (p.time, p.archive, p.line_no, p.Price, p.Volume)) AS earlier
  FROM t JOIN t p ON t.Comm = p.Comm AND t.Contract_Type = p.Contract_Type AND t.Mth_Code = p.Mth_Code AND t.Year = p.Year AND t.Strike = p.Strike AND t.Trade_Date = p.Trade_Date
    AND p.Price <> t.Price AND (p.time, p.archive, p.line_no, p.Price, p.Volume) < (t.time, t.archive, t.line_no, t.Price, t.Volume)
  GROUP BY t.n
),
s AS (
  SELECT t.Comm, t.Contract_Type, t.tdate AS trade_date, t.Volume AS v, t.Price AS p, (b.bid + a.ask) / 2 AS mid, (lb.bid + la.ask) / 2 AS later_mid,
         CASE WHEN 2 * t.Price > b.bid + a.ask THEN 1 WHEN 2 * t.Price < b.bid + a.ask THEN -1
              WHEN t.Price > earlier THEN 1 WHEN t.Price < earlier THEN -1 ELSE 0 END AS side
  FROM t ASOF JOIN b ON t.Comm = b.Comm AND t.Contract_Type = b.Contract_Type AND t.Mth_Code = b.Mth_Code AND t.Year = b.Year AND t.Strike = b.Strike AND t.Trade_Date = b.Trade_Date AND t.time >= b.time
         ASOF JOIN a ON t.Comm = a.Comm AND t.Contract_Type = a.Contract_Type AND t.Mth_Code = a.Mth_Code AND t.Year = a.Year AND t.Strike = a.Strike AND t.Trade_Date = a.Trade_Date AND t.time >= a.time
         ASOF JOIN b lb ON t.Comm = lb.Comm AND t.Contract_Type = lb.Contract_Type AND t.Mth_Code = lb.Mth_Code AND t.Year = lb.Year AND t.Strike = lb.Strike AND t.Trade_Date = lb.Trade_Date AND t.time + INTERVAL 5 MINUTE >= lb.time
         ASOF JOIN a la ON t.Comm = la.Comm AND t.Contract_Type = la.Contract_Type AND t.Mth_Code = la.Mth_Code AND t.Year = la.Year AND t.Strike = la.Strike AND t.Trade_Date = la.Trade_Date AND t.time + INTERVAL 5 MINUTE >= la.time
         LEFT JOIN e ON t.n = e.n
)
SELECT Comm, Contract_Type, trade_date, COUNT(*) AS trades, CAST(SUM(v) AS BIGINT) AS volume,
       SUM(v * 2 * side * (p - mid) / mid) / SUM(v) AS effective_spread,
       SUM(v * 2 * side * (p - later_mid) / mid) / SUM(v) AS realized_spread,
       SUM(v * 2 * side * (later_mid - mid) / mid) / SUM(v) AS price_impact
FROM s WHERE side <> 0 GROUP BY ALL
