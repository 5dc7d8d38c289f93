-- The ten best titles per release decade, each decade scored against its own mean votes.
WITH eligible AS (
  SELECT r.tconst, r.numVotes, r.averageRating, b.primaryTitle,
         CAST(b.startYear - (b.startYear % 10) AS INTEGER) AS decade
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
  WHERE r.numVotes >= 500 AND b.startYear IS NOT NULL),
scored AS (
  SELECT decade, tconst, primaryTitle,
         (numVotes / AVG(CAST(numVotes AS DOUBLE)) OVER (PARTITION BY decade)) * averageRating AS rankingScore
  FROM eligible),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY decade ORDER BY rankingScore DESC NULLS LAST, tconst) AS position
  FROM scored)
SELECT decade, CAST(position AS INTEGER) AS position, tconst, primaryTitle, rankingScore
FROM ranked WHERE position <= 10
