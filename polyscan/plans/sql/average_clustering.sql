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
),
tv AS (SELECT v1 AS vertex FROM tri UNION ALL SELECT v2 FROM tri UNION ALL SELECT v3 FROM tri),
tc AS (SELECT vertex, count(*) AS triangles FROM tv GROUP BY vertex)
SELECT count(*) AS vertices,
       avg(CASE WHEN deg.degree >= 2
                THEN CAST(coalesce(tc.triangles, 0) AS DOUBLE) / CAST(deg.degree * (deg.degree - 1) // 2 AS DOUBLE)
                ELSE 0.0 END) AS average
FROM deg LEFT JOIN tc ON deg.vertex = tc.vertex
