-- Year key of every (file, line, year).
SELECT archive, line_no, Year, CAST(CASE WHEN Year BETWEEN 2000 AND 2050 THEN Year - 2000 END AS INTEGER) AS YearId
FROM (SELECT DISTINCT archive, line_no, Year FROM ticks)
