WITH e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
arcs AS (SELECT src AS v, dst AS n FROM e UNION ALL SELECT dst, src FROM e),
w AS (SELECT a.n AS x, b.n AS y, a.v AS center FROM arcs a JOIN arcs b ON a.v = b.v AND a.n < b.n),
tri AS (
  SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.src = a.dst AND c.dst = b.dst
),
k4 AS (
  SELECT tri.v1, tri.v2, tri.v3, x.dst AS v4
  FROM tri JOIN e x ON x.src = tri.v3
  JOIN e y ON y.src = tri.v1 AND y.dst = x.dst
  JOIN e z ON z.src = tri.v2 AND z.dst = x.dst
),
pc AS (SELECT x, y, count(*) AS c FROM w GROUP BY x, y)
SELECT CAST(coalesce(sum(c * (c - 1) // 2), 0) // 2 AS BIGINT) AS cycles, (SELECT count(*) FROM k4) AS k4 FROM pc
