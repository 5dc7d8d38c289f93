-- Rating rows at or above the floor of 500, with the mean and the weighted score.
WITH eligible AS (
  SELECT tconst, numVotes, averageRating FROM title_ratings WHERE numVotes >= 500),
mean AS (SELECT CAST(SUM(numVotes) AS DOUBLE) / COUNT(numVotes) AS m FROM eligible)
SELECT tconst, numVotes, averageRating, (SELECT m FROM mean) AS mean_votes,
       (numVotes / (SELECT m FROM mean)) * averageRating AS rankingScore
FROM eligible
