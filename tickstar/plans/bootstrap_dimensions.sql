-- Dimension sizes after a first load's bootstrap.
SELECT * FROM (VALUES ('Dim_Action', 3::BIGINT), ('Dim_ContractType', 3), ('Dim_Month', 12), ('Dim_Year', 51),
                      ('Dim_Date', 4018), ('Dim_Time', 86400)) AS t(table_name, row_count)
UNION ALL
SELECT 'Dim_Commodity',
       (SELECT COUNT(*) FROM commodity_dim)
       + (SELECT COUNT(DISTINCT Comm) FROM ticks t WHERE Comm IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM commodity_dim c WHERE c.CommodityCode = t.Comm))
