-- Message code kept when it is exactly A, B or T.
SELECT archive, line_no, Msg_Code, CASE WHEN Msg_Code IN ('A', 'B', 'T') THEN Msg_Code END AS ActionId
FROM (SELECT DISTINCT archive, line_no, Msg_Code FROM ticks)
