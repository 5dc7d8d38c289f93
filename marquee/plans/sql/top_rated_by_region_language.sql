-- The ten best titles known to each region and language pair of alternative titles, by the global score.
WITH eligible AS (SELECT tconst, numVotes, averageRating FROM title_ratings WHERE numVotes >= 500),
scored AS (
  SELECT DISTINCT tconst, (numVotes / (SELECT AVG(CAST(numVotes AS DOUBLE)) FROM eligible)) * averageRating AS rankingScore
  FROM eligible),
known AS (SELECT DISTINCT titleId AS tconst, region, language FROM title_akas WHERE region IS NOT NULL AND language IS NOT NULL),
ranked AS (
  SELECT k.region, k.language, k.tconst, b.primaryTitle, s.rankingScore,
         ROW_NUMBER() OVER (PARTITION BY k.region, k.language ORDER BY s.rankingScore DESC NULLS LAST, k.tconst) AS position
  FROM known k JOIN scored s ON k.tconst = s.tconst JOIN title_basics b ON b.tconst = k.tconst)
SELECT region, language, CAST(position AS INTEGER) AS position, tconst, primaryTitle, rankingScore
FROM ranked WHERE position <= 10
