-- Trades by month, commodity and contract type with all subtotals, straight from the ticks.
WITH t AS (
  SELECT Volume, Comm AS CommodityCode,
         CASE Contract_Type WHEN 'F' THEN 'Futures' WHEN 'P' THEN 'Put' WHEN 'C' THEN 'Call' END AS ContractType,
         CASE WHEN Trade_Date BETWEEN 20200101 AND 20301231
              THEN CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS DATE) END AS day
  FROM (SELECT DISTINCT * FROM ticks) WHERE Msg_Code = 'T'
),
m AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS trade_month FROM t)
SELECT trade_month, CommodityCode, ContractType,
       grouping(trade_month) = 1 AS all_months, grouping(CommodityCode) = 1 AS all_commodities,
       grouping(ContractType) = 1 AS all_types,
       COUNT(*) AS trades, CAST(SUM(Volume) AS BIGINT) AS volume, COUNT(DISTINCT day) AS trading_days
FROM m GROUP BY CUBE (trade_month, CommodityCode, ContractType)
HAVING COUNT(*) > 0
