-- Zero-based month key of every (file, line, month letter).
SELECT archive, line_no, Mth_Code, CAST(CASE WHEN length(Mth_Code) = 1 AND strpos('FGHJKMNQUVXZ', Mth_Code) > 0 THEN strpos('FGHJKMNQUVXZ', Mth_Code) - 1 END AS INTEGER) AS MonthId
FROM (SELECT DISTINCT archive, line_no, Mth_Code FROM ticks)
