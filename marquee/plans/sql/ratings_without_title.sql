-- Distinct rating rows without a title row, flagged when they pass the floor of 500.
SELECT DISTINCT tconst, averageRating, numVotes, COALESCE(numVotes >= 500, false) AS eligible
FROM title_ratings r WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
