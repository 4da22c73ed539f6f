-- Every calendar day of 2020 to 2030.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS Date_Key,
       CAST(d AS DATE) AS FullDate,
       strftime(d, '%a') AS DayOfWeek,
       'Q' || CAST(quarter(d) AS VARCHAR) AS CalendarQuarter
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) AS r(d)
