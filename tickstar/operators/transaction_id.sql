-- Packed 64-bit id of every distinct tick: file day, feed group, line, variant.
WITH d AS (SELECT DISTINCT * FROM ticks),
n AS (
  SELECT d.*,
         (CAST(date_diff('day', DATE '1970-01-01',
                CAST(strptime(regexp_extract(archive, '_([0-9]{8})(?:[_.]|$)', 1), '%Y%m%d') AS DATE)) AS BIGINT) << 47)
         + (CAST((ascii(lower(regexp_extract(archive, '_[0-9]{8}_([A-Za-z])([0-9]{2})(?:_r[0-9]+)?(?:\.[^./]*)?$', 1))) - 97) * 100
                 + CAST(regexp_extract(archive, '_[0-9]{8}_([A-Za-z])([0-9]{2})(?:_r[0-9]+)?(?:\.[^./]*)?$', 2) AS INTEGER) AS BIGINT) << 35)
         + (line_no << 5)
         + (dense_rank() OVER (PARTITION BY archive, line_no ORDER BY Comm ASC NULLS FIRST, Contract_Type ASC NULLS FIRST, Mth_Code ASC NULLS FIRST, Year ASC NULLS FIRST, Strike ASC NULLS FIRST, Trade_Date ASC NULLS FIRST, Log_Time ASC NULLS FIRST, Price ASC NULLS FIRST, Msg_Code ASC NULLS FIRST, Volume ASC NULLS FIRST) - 1) AS IdTransaction
  FROM d
)
SELECT archive, line_no, IdTransaction FROM n
