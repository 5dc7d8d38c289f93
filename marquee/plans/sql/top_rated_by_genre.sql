-- The ten best titles per genre, each genre scored against its own mean votes.
WITH eligible AS (
  SELECT r.tconst, r.numVotes, r.averageRating, b.primaryTitle, b.genres
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst WHERE r.numVotes >= 500),
by_genre AS (
  SELECT * FROM (SELECT *, unnest(list_distinct(string_split(genres, ','))) AS genre FROM eligible)
  WHERE genre <> ''),
scored AS (
  SELECT genre, tconst, primaryTitle,
         (numVotes / AVG(CAST(numVotes AS DOUBLE)) OVER (PARTITION BY genre)) * averageRating AS rankingScore
  FROM by_genre),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY rankingScore DESC NULLS LAST, tconst) AS position
  FROM scored)
SELECT genre, CAST(position AS INTEGER) AS position, tconst, primaryTitle, rankingScore
FROM ranked WHERE position <= 10
