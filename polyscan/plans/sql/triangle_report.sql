WITH parsed AS (
  SELECT line_no, value,
         TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+) ([+-]?[0-9]+)( |$)', 1) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+) ([+-]?[0-9]+)( |$)', 2) AS BIGINT) AS dst,
         regexp_matches(value, '^([+-]?[0-9]+) ([+-]?[0-9]+)( |$)') AS matched
  FROM edge_lines
),
good AS (SELECT line_no, src, dst FROM parsed WHERE matched AND src IS NOT NULL AND dst IS NOT NULL),
e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM good WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
tri AS (
  SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.src = a.dst AND c.dst = b.dst
)
SELECT CAST(1 AS BIGINT) AS line, '=== Unique Triangles ===' AS value
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY v1, v2, v3), concat_ws(',', v1, v2, v3) FROM tri
