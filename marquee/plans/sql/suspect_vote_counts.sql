-- Observations with more than ten times the lower median of the counts known of their title.
WITH {ingested_feed},
obs AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tconst, feed_day ORDER BY line_no DESC, file_name DESC) AS k FROM ing)
  WHERE k = 1),
known AS (
  SELECT tconst, numVotes FROM obs
  UNION ALL SELECT tconst, numVotes FROM (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings) WHERE numVotes > 0),
typical AS (SELECT tconst, quantile_disc(numVotes, 0.5) AS typical_votes FROM known GROUP BY tconst)
SELECT o.tconst, o.feed_day, o.numVotes, t.typical_votes,
       o.feed_day = (SELECT MAX(feed_day) FROM obs l WHERE l.tconst = o.tconst) AS is_latest
FROM obs o JOIN typical t ON o.tconst = t.tconst
WHERE o.numVotes > 10 * t.typical_votes
