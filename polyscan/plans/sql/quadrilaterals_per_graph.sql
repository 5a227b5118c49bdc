WITH e AS (
  SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
  FROM graph_edges WHERE src <> dst
),
arcs AS (SELECT graph_id, src AS v, dst AS n FROM e UNION ALL SELECT graph_id, dst, src FROM e),
w AS (SELECT a.graph_id, a.n AS x, b.n AS y, a.v AS center FROM arcs a JOIN arcs b ON a.graph_id = b.graph_id AND a.v = b.v AND a.n < b.n),
q AS (
  SELECT DISTINCT graph_id, t[1] AS v1, t[2] AS v2, t[3] AS v3, t[4] AS v4
  FROM (SELECT p.graph_id, list_sort([p.x, p.y, p.center, r.center]) AS t
        FROM w p JOIN w r ON p.graph_id = r.graph_id AND p.x = r.x AND p.y = r.y AND p.center < r.center)
)
SELECT graph_id, v1, v2, v3, v4 FROM q
