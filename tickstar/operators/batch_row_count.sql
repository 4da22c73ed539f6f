-- Rows per day file, as loaded and distinct.
SELECT archive, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ticks t2 WHERE t2.archive = t.archive)) AS BIGINT) AS distinct_rows,
       MAX(line_no) AS max_line_no
FROM ticks t GROUP BY archive
