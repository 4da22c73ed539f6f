-- The commodity dimension after the upsert, new codes flagged.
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
dim AS (SELECT Commodity_Key, CommodityCode FROM commodity_dim UNION ALL SELECT * FROM newkeys)
SELECT CAST(Commodity_Key AS INTEGER) AS Commodity_Key, CommodityCode, FALSE AS is_new FROM commodity_dim
UNION ALL
SELECT Commodity_Key, CommodityCode, TRUE AS is_new FROM newkeys
