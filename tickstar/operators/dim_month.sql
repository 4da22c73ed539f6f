-- Futures month letters with zero-based key and 1-based month number.
SELECT CAST(i - 1 AS INTEGER) AS Month_Key,
       substr('FGHJKMNQUVXZ', i, 1) AS MonthCode,
       CAST(i AS INTEGER) AS Month,
       strftime(make_date(2000, i, 1), '%b') AS MonthName
FROM range(1, 13) AS r(i)
