WITH e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
arcs AS (SELECT src AS v, dst AS n FROM e UNION ALL SELECT dst, src FROM e),
tri AS (
  SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.src = a.dst AND c.dst = b.dst
),
loops AS (SELECT DISTINCT src AS a FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src = dst),
rows AS (
  SELECT [v1, v2, v3] AS t FROM tri
  UNION ALL SELECT [a, a, a] FROM loops
  UNION ALL SELECT list_sort([v, v, n]) FROM arcs WHERE v IN (SELECT a FROM loops)
)
SELECT DISTINCT t[1] AS v1, t[2] AS v2, t[3] AS v3 FROM rows
