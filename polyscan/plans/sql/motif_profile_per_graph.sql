WITH e AS (
  SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
  FROM graph_edges WHERE src <> dst
),
arcs AS (SELECT graph_id, src AS v, dst AS n FROM e UNION ALL SELECT graph_id, dst, src FROM e),
w AS (SELECT a.graph_id, a.n AS x, b.n AS y, a.v AS center FROM arcs a JOIN arcs b ON a.graph_id = b.graph_id AND a.v = b.v AND a.n < b.n),
tri AS (
  SELECT a.graph_id, a.src AS v1, a.dst AS v2, b.dst AS v3
  FROM e a JOIN e b ON a.graph_id = b.graph_id AND a.src = b.src AND a.dst < b.dst
  JOIN e c ON c.graph_id = a.graph_id AND c.src = a.dst AND c.dst = b.dst
),
q AS (
  SELECT DISTINCT graph_id, t[1] AS v1, t[2] AS v2, t[3] AS v3, t[4] AS v4
  FROM (SELECT p.graph_id, list_sort([p.x, p.y, p.center, r.center]) AS t
        FROM w p JOIN w r ON p.graph_id = r.graph_id AND p.x = r.x AND p.y = r.y AND p.center < r.center)
),
ids AS (SELECT graph_id FROM graphs UNION SELECT graph_id FROM graph_edges),
ec AS (SELECT graph_id, count(*) AS n FROM e GROUP BY graph_id),
dg AS (SELECT graph_id, v, count(*) AS d FROM arcs GROUP BY graph_id, v),
wc AS (SELECT graph_id, sum(d * (d - 1) // 2) AS n FROM dg GROUP BY graph_id),
tc AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY graph_id),
qc AS (SELECT graph_id, count(*) AS n FROM q GROUP BY graph_id),
pc AS (SELECT graph_id, x, y, count(*) AS c FROM w GROUP BY graph_id, x, y),
cc AS (SELECT graph_id, sum(c * (c - 1) // 2) // 2 AS n FROM pc GROUP BY graph_id)
SELECT ids.graph_id,
       CAST(coalesce(ec.n, 0) AS BIGINT) AS edges,
       CAST(coalesce(wc.n, 0) AS BIGINT) AS wedges,
       CAST(coalesce(tc.n, 0) AS BIGINT) AS triangles,
       CAST(coalesce(qc.n, 0) AS BIGINT) AS quadrilaterals,
       CAST(coalesce(cc.n, 0) AS BIGINT) AS cycles,
       g.label
FROM ids
LEFT JOIN ec ON ec.graph_id = ids.graph_id
LEFT JOIN wc ON wc.graph_id = ids.graph_id
LEFT JOIN tc ON tc.graph_id = ids.graph_id
LEFT JOIN qc ON qc.graph_id = ids.graph_id
LEFT JOIN cc ON cc.graph_id = ids.graph_id
LEFT JOIN graphs g ON g.graph_id = ids.graph_id
