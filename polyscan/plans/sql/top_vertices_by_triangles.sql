WITH e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
tri AS (
  SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.src = a.dst AND c.dst = b.dst
),
tv AS (SELECT v1 AS vertex FROM tri UNION ALL SELECT v2 FROM tri UNION ALL SELECT v3 FROM tri),
tc AS (SELECT vertex, count(*) AS triangles FROM tv GROUP BY vertex)
SELECT CAST(rank AS INT) AS rank, vertex, triangles FROM (
  SELECT vertex, triangles, row_number() OVER (ORDER BY triangles DESC, vertex) AS rank FROM tc
) WHERE rank <= 100
