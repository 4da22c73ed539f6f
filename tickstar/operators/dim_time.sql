-- One row per second of the day.
SELECT CAST((s // 3600) * 10000 + ((s // 60) % 60) * 100 + s % 60 AS INTEGER) AS Time_Key,
       lpad(CAST(s // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((s // 60) % 60 AS VARCHAR), 2, '0')
         || ':' || lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS FullTime,
       CAST(s // 3600 AS INTEGER) AS Hour,
       CAST((s // 60) % 60 AS INTEGER) AS Minute,
       CAST(s % 60 AS INTEGER) AS Second
FROM range(0, 86400) AS r(s)
