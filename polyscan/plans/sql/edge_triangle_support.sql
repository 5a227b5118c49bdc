WITH e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
tri AS (
  SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.src = a.dst AND c.dst = b.dst
),
te AS (
  SELECT v1 AS src, v2 AS dst FROM tri UNION ALL SELECT v1, v3 FROM tri UNION ALL SELECT v2, v3 FROM tri
),
sc AS (SELECT src, dst, count(*) AS support FROM te GROUP BY src, dst)
SELECT e.src, e.dst, CAST(coalesce(sc.support, 0) AS BIGINT) AS support
FROM e LEFT JOIN sc ON e.src = sc.src AND e.dst = sc.dst
