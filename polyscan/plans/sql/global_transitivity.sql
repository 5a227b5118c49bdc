WITH e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
arcs AS (SELECT src AS v, dst AS n FROM e UNION ALL SELECT dst, src FROM e),
deg AS (SELECT v AS vertex, count(*) AS degree FROM arcs GROUP BY v),
tri AS (
  SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.src = a.dst AND c.dst = b.dst
)
SELECT t.n AS triangles, wd.w AS wedges,
       CASE WHEN wd.w > 0 THEN CAST(3 AS DOUBLE) * t.n / wd.w END AS transitivity
FROM (SELECT count(*) AS n FROM tri) t,
     (SELECT CAST(coalesce(sum(degree * (degree - 1) // 2), 0) AS BIGINT) AS w FROM deg) wd
