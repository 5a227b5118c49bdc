WITH e AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
nb AS (SELECT CASE WHEN src = 100 THEN dst ELSE src END AS n FROM e WHERE src = 100 OR dst = 100)
SELECT src AS a, dst AS b FROM e WHERE src IN (SELECT n FROM nb) AND dst IN (SELECT n FROM nb)
