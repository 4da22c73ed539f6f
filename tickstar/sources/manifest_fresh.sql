-- Freshness as of every UTC day with a fetch: the last fetch by then with a complete entry.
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
        FROM c WHERE file_date IS NOT NULL GROUP BY fetched_at)
),
days AS (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS as_of FROM manifest_snapshots),
pick AS (
  SELECT days.as_of, arg_max(latest.fetched_at, latest.fetched_at) AS fetched_at
  FROM days JOIN latest ON CAST(timezone('UTC', latest.fetched_at) AS DATE) <= days.as_of
  GROUP BY days.as_of
)
SELECT pick.as_of, latest.fetched_at, latest.key, latest.file_date, latest.data_file,
       latest.file_date = pick.as_of - 1 AS fresh
FROM pick JOIN latest USING (fetched_at)
