-- Per title, runs of observations with equal values as dated periods.
WITH {ingested_feed},
obs AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY tconst, feed_day ORDER BY line_no DESC, file_name DESC) AS k FROM ing)
  WHERE k = 1),
runs AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tconst ORDER BY feed_day)
          - ROW_NUMBER() OVER (PARTITION BY tconst, averageRating, numVotes ORDER BY feed_day) AS run
  FROM obs),
periods AS (
  SELECT tconst, MIN(feed_day) AS valid_from, averageRating, numVotes, COUNT(*) AS observed_days
  FROM runs GROUP BY tconst, averageRating, numVotes, run)
SELECT tconst, valid_from, LEAD(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from) AS valid_to,
       averageRating, numVotes, observed_days
FROM periods
