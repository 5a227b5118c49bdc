WITH v AS (
  SELECT event_id, event_time, ingest_time, src, dst, lower(trim(op)) AS opn,
         least(src, dst) AS a, greatest(src, dst) AS b
  FROM edge_stream
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND lower(trim(op)) IN ('add', 'remove')
),
last AS (
  SELECT a, b, opn, event_time FROM (
    SELECT a, b, opn, event_time, row_number() OVER (PARTITION BY a, b ORDER BY event_time DESC, event_id DESC) AS rn FROM v
  ) WHERE rn = 1
)
SELECT a AS src, b AS dst, event_time AS since FROM last WHERE opn = 'add'
