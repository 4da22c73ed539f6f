-- Download address and CSV member name of every distinct complete entry.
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
SELECT key, data_file, replace('https://feed.example.invalid/{key}/tick.zip', '{key}', key) AS url,
       CASE WHEN length(data_file) < 3 THEN 'csv' ELSE substr(data_file, 1, length(data_file) - 3) || 'csv' END AS csv_name
FROM (SELECT DISTINCT key, data_file FROM items
      WHERE key IS NOT NULL AND Date IS NOT NULL AND data_file IS NOT NULL)
