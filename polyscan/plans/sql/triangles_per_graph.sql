WITH e AS (
  SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
  FROM graph_edges WHERE src <> dst
),
tri AS (
  SELECT a.graph_id, a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.graph_id = b.graph_id AND a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.graph_id = a.graph_id AND c.src = a.dst AND c.dst = b.dst
)
SELECT graph_id, v1, v2, v3 FROM tri
