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
c AS (SELECT x, y, count(*) AS common FROM w GROUP BY x, y HAVING count(*) >= 2),
o AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = c.x AND e.dst = c.y)),
d AS (SELECT x AS vertex, y AS candidate, common FROM o UNION ALL SELECT y, x, common FROM o)
SELECT vertex, candidate, common, CAST(rank AS INT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY vertex ORDER BY common DESC, candidate) AS rank FROM d
) WHERE rank <= 10
