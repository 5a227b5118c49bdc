SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) AS rows,
       count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS redelivered,
       count(*) FILTER (WHERE ingest_time > event_time + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE NOT (src IS NOT NULL AND dst IS NOT NULL AND src <> dst
                                   AND coalesce(lower(trim(op)) IN ('add', 'remove'), false))) AS invalid
FROM edge_stream GROUP BY 1
