-- A commodity dimension built from the ticks alone: dense keys from 0.
WITH t AS (
  SELECT Comm AS code, archive,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(archive, '_([0-9]{8})(?:[_.]|$)', 1), '') AS INTEGER), 99991231) AS fk
  FROM ticks WHERE Comm IS NOT NULL
),
f AS (SELECT code, CAST(COUNT(*) AS BIGINT) AS rows, arg_min(archive, (fk, archive)) AS first_archive,
             MIN(fk) AS fk FROM t GROUP BY code)
SELECT CAST(row_number() OVER (ORDER BY fk, first_archive, code) - 1 AS INTEGER) AS Commodity_Key,
       code AS CommodityCode
FROM f
