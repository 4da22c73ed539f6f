-- Trading life of each commodity: trades with a real trade date, distinct rows.
WITH t AS (
  SELECT *, CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM (SELECT DISTINCT * FROM ticks)
  WHERE Msg_Code = 'T' AND Comm IS NOT NULL AND Trade_Date BETWEEN 10000101 AND 99991231
)
SELECT Comm,
       MIN(d) AS first_trade_date,
       MAX(d) AS last_trade_date,
       CAST(COUNT(DISTINCT d) AS BIGINT) AS active_days,
       CAST(COUNT(*) AS BIGINT) AS trades,
       CAST(SUM(Volume) AS BIGINT) AS volume
FROM t
WHERE d IS NOT NULL
GROUP BY Comm
