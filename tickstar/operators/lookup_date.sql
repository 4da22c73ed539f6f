-- Trade date kept when it is a real calendar date of 2020-2030.
SELECT archive, line_no, Trade_Date, CASE WHEN Trade_Date BETWEEN 20200101 AND 20301231 AND try_strptime(CAST(Trade_Date AS VARCHAR), '%Y%m%d') IS NOT NULL THEN Trade_Date END AS DateId
FROM (SELECT DISTINCT archive, line_no, Trade_Date FROM ticks)
