-- Distinct rated rows per title type and whole rating step, with votes and floor passes.
WITH r AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings WHERE averageRating IS NOT NULL)
SELECT b.titleType, CAST(FLOOR(r.averageRating) AS INTEGER) AS bucket, COUNT(*) AS rows,
       CAST(SUM(r.numVotes) AS BIGINT) AS votes, COUNT(*) FILTER (WHERE r.numVotes >= 500) AS eligible
FROM r LEFT JOIN title_basics b ON r.tconst = b.tconst
GROUP BY b.titleType, CAST(FLOOR(r.averageRating) AS INTEGER)
