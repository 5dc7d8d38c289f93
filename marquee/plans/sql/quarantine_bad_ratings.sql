-- Each delivered rating row with the first rule it breaks; of n clean copies, n-1 are repeats.
WITH r AS (
  SELECT t.tconst, t.averageRating, t.numVotes, b.tconst IS NOT NULL AS known,
         ROW_NUMBER() OVER (PARTITION BY t.tconst, t.averageRating, t.numVotes) AS copy
  FROM title_ratings t LEFT JOIN (SELECT DISTINCT tconst FROM title_basics) b ON t.tconst = b.tconst)
SELECT tconst, averageRating, numVotes,
  CASE WHEN NOT known THEN 'unknown_title'
       WHEN numVotes IS NULL THEN 'null_votes'
       WHEN averageRating IS NULL THEN 'null_rating'
       WHEN averageRating < 1.0 OR averageRating > 10.0 THEN 'rating_out_of_range'
       WHEN numVotes < 0 THEN 'negative_votes'
       WHEN copy > 1 THEN 'repeated' END AS reason
FROM r
