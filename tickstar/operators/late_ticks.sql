-- Rows dated before or after the day their file covers.
WITH d AS (
  SELECT archive,
         CAST(strptime(regexp_extract(archive, '_([0-9]{8})(?:[_.]|$)', 1), '%Y%m%d') AS DATE) AS file_date,
         CASE WHEN Trade_Date BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') AS DATE) END AS td
  FROM (SELECT DISTINCT * FROM ticks)
)
SELECT archive, file_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE td < file_date) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE td > file_date) AS BIGINT) AS early_rows,
       MIN(td) FILTER (WHERE td < file_date) AS oldest_trade_date,
       CAST(date_diff('day', MIN(td) FILTER (WHERE td < file_date), file_date) AS INTEGER) AS max_days_late
FROM d GROUP BY archive, file_date
