-- One row per item of every parsable listing.
WITH s AS (SELECT DISTINCT * FROM manifest_snapshots),
p AS (SELECT fetched_at, http_status, try(CAST(json(payload) AS JSON)) AS j FROM s),
ok AS (SELECT fetched_at, http_status, j FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY'),
items AS (
  SELECT fetched_at, CAST(e.key AS INTEGER) AS pos,
         json_extract_string(e.value, '$.key') AS key,
         json_extract_string(e.value, '$.Date') AS Date,
         json_extract_string(e.value, '$."Data File"') AS data_file
  FROM ok, json_each(j, '$.items') AS e
)
SELECT fetched_at, pos, key, Date, data_file FROM items
