WITH v AS (
  SELECT event_id, event_time, ingest_time, src, dst, lower(trim(op)) AS opn,
         least(src, dst) AS a, greatest(src, dst) AS b
  FROM edge_stream
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND lower(trim(op)) IN ('add', 'remove')
),
fa AS (SELECT a AS src, b AS dst, min(event_time) AS t FROM v WHERE opn = 'add' GROUP BY a, b),
e AS (SELECT src, dst FROM fa),
tri AS (
  SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.src = a.dst AND c.dst = b.dst
),
ct AS (
  SELECT tri.v1, tri.v2, tri.v3, greatest(x.t, y.t, z.t) AS closed_at
  FROM tri JOIN fa x ON x.src = tri.v1 AND x.dst = tri.v2
  JOIN fa y ON y.src = tri.v1 AND y.dst = tri.v3
  JOIN fa z ON z.src = tri.v2 AND z.dst = tri.v3
)
SELECT v1, v2, v3 FROM ct WHERE closed_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
