-- Per release year: titles, rated titles, total votes and vote-weighted mean rating.
WITH r AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings)
SELECT b.startYear, COUNT(DISTINCT b.tconst) AS titles,
       COUNT(DISTINCT r.tconst) AS rated,
       CAST(COALESCE(SUM(r.numVotes), 0) AS BIGINT) AS votes,
       SUM(CASE WHEN r.numVotes > 0 AND r.averageRating IS NOT NULL THEN r.numVotes * r.averageRating END)
         / CAST(SUM(CASE WHEN r.numVotes > 0 AND r.averageRating IS NOT NULL THEN r.numVotes END) AS DOUBLE)
         AS weighted_rating
FROM title_basics b LEFT JOIN r ON r.tconst = b.tconst
GROUP BY b.startYear
