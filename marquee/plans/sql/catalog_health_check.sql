-- Offending rows per table and check.
SELECT 'title_basics' AS table_name, 'rows' AS "check", COUNT(*) AS problems FROM title_basics
UNION ALL SELECT 'title_basics', 'null_key', COUNT(*) FILTER (WHERE tconst IS NULL) FROM title_basics
UNION ALL SELECT 'title_basics', 'null_label', COUNT(*) FILTER (WHERE primaryTitle IS NULL) FROM title_basics
UNION ALL SELECT 'title_basics', 'repeated_rows', (SELECT COUNT(*) FROM title_basics) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM title_basics))
UNION ALL SELECT 'title_ratings', 'rows', COUNT(*) FROM title_ratings
UNION ALL SELECT 'title_ratings', 'null_key', COUNT(*) FILTER (WHERE tconst IS NULL) FROM title_ratings
UNION ALL SELECT 'title_ratings', 'repeated_rows', (SELECT COUNT(*) FROM title_ratings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM title_ratings))
UNION ALL SELECT 'title_ratings', 'unknown_title', COUNT(*) FROM title_ratings r WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
UNION ALL SELECT 'title_principals', 'rows', COUNT(*) FROM title_principals
UNION ALL SELECT 'title_principals', 'null_key', COUNT(*) FILTER (WHERE tconst IS NULL) FROM title_principals
UNION ALL SELECT 'title_principals', 'repeated_rows', (SELECT COUNT(*) FROM title_principals) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM title_principals))
UNION ALL SELECT 'title_principals', 'unknown_title', COUNT(*) FROM title_principals r WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
UNION ALL SELECT 'title_principals', 'unknown_person', COUNT(*) FROM title_principals r WHERE NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = r.nconst)
UNION ALL SELECT 'name_basics', 'rows', COUNT(*) FROM name_basics
UNION ALL SELECT 'name_basics', 'null_key', COUNT(*) FILTER (WHERE nconst IS NULL) FROM name_basics
UNION ALL SELECT 'name_basics', 'null_label', COUNT(*) FILTER (WHERE primaryName IS NULL) FROM name_basics
UNION ALL SELECT 'name_basics', 'repeated_rows', (SELECT COUNT(*) FROM name_basics) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM name_basics))
UNION ALL SELECT 'title_akas', 'rows', COUNT(*) FROM title_akas
UNION ALL SELECT 'title_akas', 'null_key', COUNT(*) FILTER (WHERE titleId IS NULL) FROM title_akas
UNION ALL SELECT 'title_akas', 'null_label', COUNT(*) FILTER (WHERE title IS NULL) FROM title_akas
UNION ALL SELECT 'title_akas', 'repeated_rows', (SELECT COUNT(*) FROM title_akas) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM title_akas))
UNION ALL SELECT 'title_akas', 'unknown_title', COUNT(*) FROM title_akas r WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.titleId)
