WITH lparsed AS (
  SELECT line_no, value,
         TRY_CAST(regexp_extract(value, '^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)(\s|$)', 1) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(value, '^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)(\s|$)', 2) AS BIGINT) AS dst,
         regexp_matches(value, '^\s*(#.*)?$') AS skipped,
         regexp_matches(value, '^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)(\s|$)') AS matched
  FROM edge_lines
),
lgood AS (SELECT line_no, src, dst FROM lparsed WHERE NOT skipped AND matched AND src IS NOT NULL AND dst IS NOT NULL)
SELECT line_no, src, dst FROM lgood
