-- Distinct codes (NULL as one value) and their row counts.
SELECT Comm, CAST(COUNT(*) AS BIGINT) AS rows FROM ticks GROUP BY Comm
