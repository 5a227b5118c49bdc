WITH e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
arcs AS (SELECT src AS v, dst AS n FROM e UNION ALL SELECT dst, src FROM e)
SELECT
  (SELECT count(*) FROM edges) AS total_rows,
  (SELECT count(*) FROM edges WHERE src IS NULL OR dst IS NULL) AS null_rows,
  (SELECT count(*) FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src = dst) AS loop_rows,
  (SELECT count(*) FROM e) AS simple_edges,
  (SELECT count(*) FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst) - (SELECT count(*) FROM e) AS duplicate_rows,
  (SELECT count(DISTINCT v) FROM arcs) AS vertices
