WITH parsed AS (
  SELECT line_no, value,
         TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+) ([+-]?[0-9]+)( |$)', 1) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(value, '^([+-]?[0-9]+) ([+-]?[0-9]+)( |$)', 2) AS BIGINT) AS dst,
         regexp_matches(value, '^([+-]?[0-9]+) ([+-]?[0-9]+)( |$)') AS matched
  FROM edge_lines
),
good AS (SELECT line_no, src, dst FROM parsed WHERE matched AND src IS NOT NULL AND dst IS NOT NULL),
lparsed AS (
  SELECT line_no, value,
         TRY_CAST(regexp_extract(value, '^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)(\s|$)', 1) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(value, '^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)(\s|$)', 2) AS BIGINT) AS dst,
         regexp_matches(value, '^\s*(#.*)?$') AS skipped,
         regexp_matches(value, '^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)(\s|$)') AS matched
  FROM edge_lines
),
lgood AS (SELECT line_no, src, dst FROM lparsed WHERE NOT skipped AND matched AND src IS NOT NULL AND dst IS NOT NULL)
SELECT p.line_no, p.value,
       CASE WHEN l.skipped THEN 'skipped'
            WHEN l.matched AND l.src IS NOT NULL AND l.dst IS NOT NULL THEN 'good'
            ELSE 'bad' END AS lenient
FROM parsed p JOIN lparsed l ON p.line_no = l.line_no
WHERE NOT (p.matched AND p.src IS NOT NULL AND p.dst IS NOT NULL)
