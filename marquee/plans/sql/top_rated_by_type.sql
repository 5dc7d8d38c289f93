-- The five best titles per title type, each type scored against its own mean votes.
WITH eligible AS (
  SELECT r.tconst, r.numVotes, r.averageRating, b.primaryTitle, b.titleType
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst WHERE r.numVotes >= 500),
scored AS (
  SELECT titleType, tconst, primaryTitle,
         AVG(CAST(numVotes AS DOUBLE)) OVER (PARTITION BY titleType) AS mean_votes,
         (numVotes / AVG(CAST(numVotes AS DOUBLE)) OVER (PARTITION BY titleType)) * averageRating AS rankingScore
  FROM eligible),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY titleType ORDER BY rankingScore DESC NULLS LAST, tconst) AS position
  FROM scored)
SELECT titleType, CAST(position AS INTEGER) AS position, tconst, primaryTitle, rankingScore, mean_votes
FROM ranked WHERE position <= 5
