SELECT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL
UNION ALL
SELECT dst AS src, src AS dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL
