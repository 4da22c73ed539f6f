-- Codes in the ticks that the dimension lacks, with their first file.
WITH t AS (
  SELECT Comm AS code, archive,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(archive, '_([0-9]{8})(?:[_.]|$)', 1), '') AS INTEGER), 99991231) AS fk
  FROM ticks WHERE Comm IS NOT NULL
),
f AS (SELECT code, CAST(COUNT(*) AS BIGINT) AS rows, arg_min(archive, (fk, archive)) AS first_archive,
             MIN(fk) AS fk FROM t GROUP BY code)
SELECT code, first_archive, CAST(strptime(CAST(fk AS VARCHAR), '%Y%m%d') AS DATE) AS first_file_date, rows
FROM f WHERE NOT EXISTS (SELECT 1 FROM commodity_dim c WHERE c.CommodityCode = f.code)
