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
),
m AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS m FROM good WHERE src <> dst GROUP BY 1, 2),
loops AS (SELECT src AS a, count(*) AS k FROM good WHERE src = dst GROUP BY 1),
wa AS (SELECT a, b, m FROM m UNION ALL SELECT b, a, m FROM m),
mrows AS (
  SELECT [v1, v2, v3, v4] AS t FROM q
  UNION ALL SELECT list_sort([x.a, x.a, x.b, y.b]) FROM wa x JOIN wa y ON x.a = y.a AND x.b <> y.b WHERE x.m * y.m >= 2
  UNION ALL SELECT list_sort([x.a, x.a, x.b, y.b]) FROM wa x JOIN wa y ON x.a = y.a AND x.b < y.b
            JOIN e ON e.src = x.b AND e.dst = y.b WHERE x.a IN (SELECT a FROM loops)
  UNION ALL SELECT [a, a, b, b] FROM m WHERE m >= 3 OR (a IN (SELECT a FROM loops) AND b IN (SELECT a FROM loops))
  UNION ALL SELECT list_sort([a, a, a, b]) FROM wa WHERE a IN (SELECT a FROM loops)
  UNION ALL SELECT [a, a, a, a] FROM loops WHERE k >= 2
),
mq AS (SELECT DISTINCT t[1] AS v1, t[2] AS v2, t[3] AS v3, t[4] AS v4 FROM mrows)
SELECT v1, v2, v3, v4 FROM mq
