-- Eligible rows, mean votes and best title for each of six vote floors.
WITH floors AS (SELECT CAST(f AS BIGINT) AS floor FROM (VALUES (1), (100), (500), (1000), (10000), (100000)) t(f)),
rows AS (
  SELECT f.floor, r.tconst, r.numVotes, r.averageRating
  FROM floors f JOIN title_ratings r ON r.numVotes >= f.floor),
stats AS (SELECT floor, COUNT(*) AS eligible, AVG(CAST(numVotes AS DOUBLE)) AS mean_votes FROM rows GROUP BY floor),
best AS (
  SELECT floor, tconst AS best_tconst FROM (
    SELECT r.floor, r.tconst, ROW_NUMBER() OVER (
      PARTITION BY r.floor ORDER BY (r.numVotes / s.mean_votes) * r.averageRating DESC NULLS LAST, r.tconst) AS k
    FROM rows r JOIN stats s USING (floor)) WHERE k = 1)
SELECT f.floor, COALESCE(s.eligible, 0) AS eligible, s.mean_votes, b.best_tconst
FROM floors f LEFT JOIN stats s USING (floor) LEFT JOIN best b USING (floor)
