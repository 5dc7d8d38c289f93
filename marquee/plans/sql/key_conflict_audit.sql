-- Rows, repeated keys and conflicting keys per table with a natural key.
WITH r AS (SELECT tconst, COUNT(*) AS n, COUNT(DISTINCT (tconst, averageRating, numVotes)) AS v FROM title_ratings GROUP BY ALL),
p AS (SELECT tconst, ordering, COUNT(*) AS n, COUNT(DISTINCT (tconst, ordering, nconst, category, job, characters)) AS v FROM title_principals GROUP BY ALL),
a AS (SELECT titleId, ordering, COUNT(*) AS n, COUNT(DISTINCT (titleId, ordering, title, region, language, types, attributes, isOriginalTitle)) AS v FROM title_akas GROUP BY ALL),
f AS (SELECT file_name, delivered_at, line_no, COUNT(*) AS n, COUNT(DISTINCT (file_name, delivered_at, line_no, line)) AS v FROM ratings_feed GROUP BY ALL)
SELECT 'title_ratings' AS table_name, SUM(n)::BIGINT AS rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_keys, COUNT(*) FILTER (WHERE v > 1) AS conflicting_keys FROM r
UNION ALL SELECT 'title_principals', SUM(n)::BIGINT, COUNT(*) FILTER (WHERE n > 1), COUNT(*) FILTER (WHERE v > 1) FROM p
UNION ALL SELECT 'title_akas', SUM(n)::BIGINT, COUNT(*) FILTER (WHERE n > 1), COUNT(*) FILTER (WHERE v > 1) FROM a
UNION ALL SELECT 'ratings_feed', SUM(n)::BIGINT, COUNT(*) FILTER (WHERE n > 1), COUNT(*) FILTER (WHERE v > 1) FROM f
