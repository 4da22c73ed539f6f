-- Commodity key of every (file, line, code), NULL when unmatched.
SELECT k.archive, k.line_no, k.Comm, CAST(c.Commodity_Key AS INTEGER) AS CommodityId
FROM (SELECT DISTINCT archive, line_no, Comm FROM ticks) k
LEFT JOIN commodity_dim c ON c.CommodityCode = k.Comm
