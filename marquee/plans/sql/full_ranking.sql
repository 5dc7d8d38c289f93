-- Every eligible rating row with its unique position and the dense rank of its score.
WITH eligible AS (SELECT tconst, numVotes, averageRating FROM title_ratings WHERE numVotes >= 500),
scored AS (
  SELECT tconst, (numVotes / (SELECT AVG(CAST(numVotes AS DOUBLE)) FROM eligible)) * averageRating AS rankingScore
  FROM eligible)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rankingScore DESC NULLS LAST, tconst) AS BIGINT) AS position,
       tconst, rankingScore,
       CASE WHEN rankingScore IS NULL THEN NULL
            ELSE CAST(DENSE_RANK() OVER (ORDER BY rankingScore DESC NULLS LAST) AS BIGINT) END AS dense_rank
FROM scored
