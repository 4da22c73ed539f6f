-- The three message codes.
SELECT * FROM (VALUES ('A', 'Ask'), ('B', 'Bid'), ('T', 'Traded')) AS t(Action_Key, Action)
