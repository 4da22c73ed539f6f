-- State of the commodity dimension.
SELECT CAST(COUNT(*) AS BIGINT) AS dim_rows,
       CAST(COUNT(DISTINCT CommodityCode) AS BIGINT) AS distinct_codes,
       CAST(MAX(Commodity_Key) AS BIGINT) AS max_key,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT CommodityCode FROM commodity_dim GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_codes,
       COUNT(*) = 0 AS is_empty,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT Comm FROM ticks t WHERE Comm IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM commodity_dim c WHERE c.CommodityCode = t.Comm))) AS new_codes,
       CAST(COALESCE(MAX(Commodity_Key) + 1, 0) AS BIGINT) AS next_key
FROM commodity_dim
