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
arcs AS (SELECT src AS v, dst AS n FROM e UNION ALL SELECT dst, src FROM e),
w AS (SELECT a.n AS x, b.n AS y, a.v AS center FROM arcs a JOIN arcs b ON a.v = b.v AND a.n < b.n),
q AS (
  SELECT DISTINCT t[1] AS v1, t[2] AS v2, t[3] AS v3, t[4] AS v4
  FROM (SELECT list_sort([p.x, p.y, p.center, r.center]) AS t
        FROM w p JOIN w r ON p.x = r.x AND p.y = r.y AND p.center < r.center)
)
SELECT CAST(1 AS BIGINT) AS line, '=== Unique Quadrilaterals ===' AS value
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY v1, v2, v3, v4), concat_ws(',', v1, v2, v3, v4) FROM q
UNION ALL
SELECT count(*) + 2, 'quadrilateral num: ' || count(*) FROM q
