-- Fact rows of every commodity key before and after each commodity's rows get its main key.
WITH t AS (
  SELECT Comm AS code, archive,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(archive, '_([0-9]{8})(?:[_.]|$)', 1), '') AS INTEGER), 99991231) AS fk
  FROM ticks WHERE Comm IS NOT NULL
),
f AS (SELECT code, arg_min(archive, (fk, archive)) AS first_archive, MIN(fk) AS fk FROM t GROUP BY code),
newkeys AS (
  SELECT CAST(COALESCE((SELECT MAX(Commodity_Key) FROM commodity_dim) + 1, 0)
              + row_number() OVER (ORDER BY fk, first_archive, code) - 1 AS INTEGER) AS Commodity_Key,
         code AS CommodityCode
  FROM f WHERE NOT EXISTS (SELECT 1 FROM commodity_dim c WHERE c.CommodityCode = f.code)
),
dim AS (SELECT Commodity_Key, CommodityCode FROM commodity_dim UNION ALL SELECT * FROM newkeys),
p AS (SELECT CAST(Commodity_Key AS INTEGER) AS k, CommodityCode, upper(regexp_replace(CommodityCode, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) AS plain FROM dim),
m AS (SELECT *, COALESCE(MIN(k) FILTER (CommodityCode = plain) OVER (PARTITION BY plain), MIN(k) OVER (PARTITION BY plain)) AS main_key FROM p),
n AS (SELECT m.*, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ticks) x WHERE x.Comm = m.CommodityCode) AS rows_before FROM m)
SELECT k AS Commodity_Key, CommodityCode, main_key, rows_before,
       CAST(CASE WHEN k = main_key THEN SUM(rows_before) OVER (PARTITION BY plain) ELSE 0 END AS BIGINT) AS rows_after
FROM n
