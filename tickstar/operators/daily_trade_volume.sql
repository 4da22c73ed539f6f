-- Trades and volume per commodity and calendar day (2020-2030), distinct rows.
WITH t AS (SELECT DISTINCT * FROM ticks)
SELECT CAST(strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS DATE) AS FullDate,
       Comm AS CommodityCode,
       CAST(COUNT(*) AS BIGINT) AS trades,
       CAST(SUM(Volume) AS BIGINT) AS volume
FROM t
WHERE Msg_Code = 'T'
  AND Comm IS NOT NULL
  AND Trade_Date BETWEEN 20200101 AND 20301231
  AND try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') IS NOT NULL
GROUP BY 1, 2
