-- Per genre: listed titles, rated titles, titles passing the floor and mean rating.
WITH r AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings),
g AS (
  SELECT DISTINCT tconst, genre FROM (
    SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM title_basics) WHERE genre <> ''),
per_title AS (
  SELECT g.genre, g.tconst, COUNT(r.tconst) > 0 AS rated,
         COALESCE(BOOL_OR(r.numVotes >= 500), FALSE) AS eligible,
         SUM(r.averageRating) AS rsum, COUNT(r.averageRating) AS rn
  FROM g LEFT JOIN r ON r.tconst = g.tconst GROUP BY g.genre, g.tconst)
SELECT genre, COUNT(*) AS titles, COUNT(*) FILTER (WHERE rated) AS rated,
       COUNT(*) FILTER (WHERE eligible) AS eligible, SUM(rsum) / CAST(SUM(rn) AS DOUBLE) AS mean_rating
FROM per_title GROUP BY genre
