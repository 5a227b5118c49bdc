WITH e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
arcs AS (SELECT src AS v, dst AS n FROM e UNION ALL SELECT dst, src FROM e),
deg AS (SELECT v AS vertex, count(*) AS degree FROM arcs GROUP BY v)
SELECT CAST(coalesce(sum(degree * (degree - 1) // 2), 0) AS BIGINT) AS wedges,
       CAST(coalesce(max(degree), 0) AS BIGINT) AS max_degree
FROM deg
