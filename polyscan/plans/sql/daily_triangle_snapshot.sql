WITH v AS (
  SELECT event_id, event_time, ingest_time, src, dst, lower(trim(op)) AS opn,
         least(src, dst) AS a, greatest(src, dst) AS b
  FROM edge_stream
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND lower(trim(op)) IN ('add', 'remove')
),
vd AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day FROM v),
pd AS (
  SELECT a, b, day, opn FROM (
    SELECT a, b, day, opn, row_number() OVER (PARTITION BY a, b, day ORDER BY event_time DESC, event_id DESC) AS rn FROM vd
  ) WHERE rn = 1
),
days AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM vd),
held AS (
  SELECT day, a, b FROM (
    SELECT d.day, x.a, x.b, x.opn, row_number() OVER (PARTITION BY d.day, x.a, x.b ORDER BY x.day DESC) AS rn
    FROM days d JOIN pd x ON x.day <= d.day
  ) WHERE rn = 1 AND opn = 'add'
),
ec AS (SELECT day, count(*) AS n FROM held GROUP BY day),
tc AS (
  SELECT h1.day, count(*) AS n
  FROM held h1 JOIN held h2 ON h1.day = h2.day AND h1.a = h2.a AND h1.b < h2.b
  JOIN held h3 ON h3.day = h1.day AND h3.a = h1.b AND h3.b = h2.b
  GROUP BY h1.day
)
SELECT days.day, CAST(coalesce(ec.n, 0) AS BIGINT) AS edges, CAST(coalesce(tc.n, 0) AS BIGINT) AS triangles
FROM days LEFT JOIN ec ON ec.day = days.day LEFT JOIN tc ON tc.day = days.day
