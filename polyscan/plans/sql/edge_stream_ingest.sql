WITH v AS (
  SELECT event_id, event_time, ingest_time, src, dst, lower(trim(op)) AS opn,
         least(src, dst) AS a, greatest(src, dst) AS b
  FROM edge_stream
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND lower(trim(op)) IN ('add', 'remove')
)
SELECT event_id,
       arg_min(event_time, ingest_time) AS event_time,
       arg_min(src, ingest_time) AS src,
       arg_min(dst, ingest_time) AS dst,
       arg_min(opn, ingest_time) AS op,
       min(ingest_time) AS first_ingest
FROM v GROUP BY event_id
