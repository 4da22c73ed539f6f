-- Suspicious values per day file over distinct rows.
WITH d AS (SELECT DISTINCT * FROM ticks)
SELECT archive, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE Comm IS NULL OR Contract_Type IS NULL OR Mth_Code IS NULL OR Year IS NULL
       OR Strike IS NULL OR Trade_Date IS NULL OR Log_Time IS NULL OR Price IS NULL OR Msg_Code IS NULL
       OR Volume IS NULL) AS BIGINT) AS rows_with_null,
  CAST(COUNT(*) FILTER (WHERE Volume <= 0) AS BIGINT) AS nonpositive_volume,
  CAST(COUNT(*) FILTER (WHERE Price <= 0) AS BIGINT) AS nonpositive_price,
  CAST(COUNT(*) FILTER (WHERE Comm IS NOT NULL AND Comm <> upper(regexp_replace(Comm, '^\s+|\s+$', '', 'g'))) AS BIGINT) AS irregular_code,
  CAST(COUNT(*) FILTER (WHERE Contract_Type IN ('C', 'P') AND (Strike IS NULL OR Strike <= 0)) AS BIGINT) AS option_without_strike,
  CAST(COUNT(*) FILTER (WHERE Contract_Type = 'F' AND Strike IS NOT NULL AND Strike <> 0) AS BIGINT) AS future_with_strike
FROM d GROUP BY archive
