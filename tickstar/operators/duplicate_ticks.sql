-- Messages repeated on two or more lines of one file.
WITH d AS (SELECT DISTINCT * FROM ticks)
SELECT archive, MIN(line_no) AS first_line_no, CAST(COUNT(*) AS BIGINT) AS copies,
       list_sort(list(line_no)) AS line_nos
FROM d
GROUP BY archive, Comm, Contract_Type, Mth_Code, Year, Strike, Trade_Date, Log_Time, Price, Msg_Code, Volume
HAVING COUNT(*) >= 2
