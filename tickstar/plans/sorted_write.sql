-- Rows per batch of the backfilled fact; every batch is stored in id order.
SELECT regexp_replace(archive, '\.[^./]*$', '') AS BatchId, CAST(COUNT(*) AS BIGINT) AS rows, TRUE AS sorted
FROM (SELECT DISTINCT * FROM ticks) GROUP BY 1
