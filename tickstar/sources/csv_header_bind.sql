-- Header check of every staged file.
WITH a AS (SELECT DISTINCT archive FROM raw_lines),
h AS (SELECT archive, MIN(line) AS line FROM raw_lines WHERE line_no = 0 GROUP BY archive),
s AS (SELECT a.archive,
             CASE WHEN h.line IS NOT NULL THEN string_split(regexp_replace(regexp_replace(h.line, '^﻿', ''), '\r$', ''), ',') END AS header
      FROM a LEFT JOIN h USING (archive))
SELECT archive, header,
       COALESCE(len(header) = 10 AND list_sort(header) = list_sort(['Comm', 'Contract_Type', 'Mth_Code', 'Year', 'Strike', 'Trade_Date', 'Log_Time', 'Price', 'Msg_Code', 'Volume']), FALSE) AS header_ok,
       COALESCE(len(header) = 10 AND list_sort(header) = list_sort(['Comm', 'Contract_Type', 'Mth_Code', 'Year', 'Strike', 'Trade_Date', 'Log_Time', 'Price', 'Msg_Code', 'Volume'])
                AND header <> ['Comm', 'Contract_Type', 'Mth_Code', 'Year', 'Strike', 'Trade_Date', 'Log_Time', 'Price', 'Msg_Code', 'Volume'], FALSE) AS reordered
FROM s
