-- Every listed day file: first listed, picked by a daily run, landed.
WITH s AS (SELECT DISTINCT * FROM manifest_snapshots),
p AS (SELECT fetched_at, http_status, try(CAST(json(payload) AS JSON)) AS j FROM s),
ok AS (SELECT fetched_at, http_status, j FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY'),
items AS (
  SELECT fetched_at, http_status, CAST(e.key AS INTEGER) AS pos,
         json_extract_string(e.value, '$.key') AS key,
         json_extract_string(e.value, '$.Date') AS Date,
         json_extract_string(e.value, '$."Data File"') AS data_file
  FROM ok, json_each(j, '$.items') AS e
),
c AS (
  SELECT *, CAST(try_strptime(Date, '%d %b %Y') AS DATE) AS file_date FROM items
  WHERE key IS NOT NULL AND Date IS NOT NULL AND data_file IS NOT NULL
    AND regexp_matches(Date, '^[0-9]{2} [A-Z][a-z]{2} [0-9]{4}$')
),
latest AS (
  SELECT fetched_at, e.pos AS pos, e.key AS key, e.file_date AS file_date, e.data_file AS data_file
  FROM (SELECT fetched_at,
               arg_min(struct_pack(pos := pos, key := key, file_date := file_date, data_file := data_file),
                       (-date_diff('day', DATE '1970-01-01', file_date), pos, key, data_file)) AS e
        FROM c WHERE file_date IS NOT NULL AND http_status = 200 GROUP BY fetched_at)
),
listed AS (SELECT file_date, data_file, MIN(fetched_at) AS first_listed_at FROM c WHERE file_date IS NOT NULL AND data_file <> '' GROUP BY ALL),
picked AS (
  SELECT file_date, data_file, MIN(fetched_at) AS picked_at FROM latest
  WHERE file_date = CAST(timezone('UTC', fetched_at) AS DATE) - 1 GROUP BY ALL
),
landed AS (SELECT regexp_extract(path, '[^/]*$') AS name, MIN(modificationTime) AS landed_at FROM day_files GROUP BY ALL)
SELECT l.file_date, l.data_file, first_listed_at, picked_at, landed_at,
       CASE WHEN landed_at IS NULL THEN 'not_landed' WHEN picked_at IS NULL THEN 'missed' ELSE 'loaded' END AS status
FROM listed l LEFT JOIN picked USING (file_date, data_file)
LEFT JOIN landed ON landed.name = left(l.data_file, greatest(length(l.data_file) - 3, 0)) || 'csv'
