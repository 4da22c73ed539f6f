-- Entries added, removed and altered between successive parsable listings.
WITH s AS (SELECT DISTINCT * FROM manifest_snapshots),
p AS (SELECT fetched_at, http_status, try(CAST(json(payload) AS JSON)) AS j FROM s),
ok AS (SELECT fetched_at, http_status, j FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY'),
items AS (
  SELECT fetched_at, CAST(e.key AS INTEGER) AS pos,
         json_extract_string(e.value, '$.key') AS key,
         json_extract_string(e.value, '$.Date') AS Date,
         json_extract_string(e.value, '$."Data File"') AS data_file
  FROM ok, json_each(j, '$.items') AS e
),
f AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_fetched_at FROM (SELECT DISTINCT fetched_at FROM ok)),
k2 AS (SELECT fetched_at, key, e.Date AS Date, e.data_file AS data_file
       FROM (SELECT fetched_at, key, arg_min(struct_pack(Date := Date, data_file := data_file), (pos, Date, data_file)) AS e
             FROM items WHERE key IS NOT NULL GROUP BY fetched_at, key)),
cur AS (SELECT f.fetched_at, k2.key, k2.Date, k2.data_file FROM f JOIN k2 USING (fetched_at) WHERE f.previous_fetched_at IS NOT NULL),
prev AS (SELECT f.fetched_at, k2.key, k2.Date, k2.data_file FROM f JOIN k2 ON k2.fetched_at = f.previous_fetched_at),
j AS (SELECT COALESCE(cur.fetched_at, prev.fetched_at) AS fetched_at, cur.key AS ck, prev.key AS pk,
             cur.Date AS cd, prev.Date AS pd, cur.data_file AS cf, prev.data_file AS pf
      FROM cur FULL OUTER JOIN prev ON cur.fetched_at = prev.fetched_at AND cur.key = prev.key),
c AS (SELECT fetched_at,
             COUNT(*) FILTER (WHERE pk IS NULL) AS added,
             COUNT(*) FILTER (WHERE ck IS NULL) AS removed,
             COUNT(*) FILTER (WHERE ck IS NOT NULL AND pk IS NOT NULL
                              AND (cd IS DISTINCT FROM pd OR cf IS DISTINCT FROM pf)) AS changed
      FROM j GROUP BY fetched_at)
SELECT f.fetched_at, f.previous_fetched_at,
       CAST(COALESCE(c.added, 0) AS BIGINT) AS added,
       CAST(COALESCE(c.removed, 0) AS BIGINT) AS removed,
       CAST(COALESCE(c.changed, 0) AS BIGINT) AS changed
FROM f LEFT JOIN c USING (fetched_at)
WHERE f.previous_fetched_at IS NOT NULL
