-- Time kept when it is a real clock time.
SELECT archive, line_no, Log_Time, CASE WHEN Log_Time BETWEEN 0 AND 235959 AND Log_Time % 100 < 60 AND (Log_Time // 100) % 100 < 60 THEN Log_Time END AS LogTimeId
FROM (SELECT DISTINCT archive, line_no, Log_Time FROM ticks)
