-- Previous calendar day of every UTC fetch day, written as the listing writes dates.
SELECT fetch_date, strftime(fetch_date - 1, '%d %b %Y') AS label
FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date FROM manifest_snapshots)
