-- Contract years 2000 to 2050.
SELECT CAST(y - 2000 AS INTEGER) AS Year_Key, CAST(y AS INTEGER) AS Year
FROM range(2000, 2051) AS r(y)
