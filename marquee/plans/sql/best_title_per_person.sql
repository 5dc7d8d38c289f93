-- Per credited person, the best-scoring credited title and their credits on it.
WITH eligible AS (SELECT tconst, numVotes, averageRating FROM title_ratings WHERE numVotes >= 500),
scored AS (
  SELECT DISTINCT tconst, (numVotes / (SELECT AVG(CAST(numVotes AS DOUBLE)) FROM eligible)) * averageRating AS rankingScore
  FROM eligible),
pairs AS (SELECT nconst, tconst, COUNT(*) AS credits FROM title_principals GROUP BY nconst, tconst),
ranked AS (
  SELECT p.nconst, p.tconst, s.rankingScore, p.credits,
         ROW_NUMBER() OVER (PARTITION BY p.nconst ORDER BY s.rankingScore DESC NULLS LAST, p.tconst) AS k
  FROM pairs p JOIN scored s ON p.tconst = s.tconst)
SELECT r.nconst, n.primaryName, r.tconst, r.rankingScore, r.credits
FROM ranked r LEFT JOIN name_basics n ON r.nconst = n.nconst WHERE r.k = 1
