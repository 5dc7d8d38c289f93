-- Per title and feed day, its votes and the change since its previous feed day.
WITH first_rows AS (
  SELECT DISTINCT r.* FROM ratings_feed r
  JOIN (SELECT file_name, MIN(delivered_at) AS t FROM ratings_feed GROUP BY file_name) f
    ON r.file_name = f.file_name AND r.delivered_at = f.t),
parsed AS (
  SELECT file_name, delivered_at, line_no, feed_day, l,
    CASE
      WHEN length(l) = 0 THEN 'empty'
      WHEN len(parts) <> 3 THEN 'field_count'
      WHEN NOT regexp_full_match(parts[1], 'tt[0-9]{7,}') THEN 'bad_key'
      WHEN NOT (parts[2] = '\N' OR (regexp_full_match(parts[2], '[0-9]+(\.[0-9]+)?')
                AND TRY_CAST(parts[2] AS DOUBLE) BETWEEN 1.0 AND 10.0)) THEN 'bad_rating'
      WHEN NOT (regexp_full_match(parts[3], '[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL) THEN 'bad_votes'
    END AS error, parts
  FROM (
    SELECT *, string_split(l, chr(9)) AS parts FROM (
      SELECT file_name, delivered_at, line_no,
             CAST(strptime(regexp_extract(file_name, '\.([0-9]{8})\.', 1), '%Y%m%d') AS DATE) AS feed_day,
             CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
      FROM first_rows WHERE line_no > 1))),
typed AS (
  SELECT file_name, delivered_at, line_no, feed_day,
    CASE WHEN error IS NULL THEN parts[1] END AS tconst,
    CASE WHEN error IS NULL AND parts[2] <> '\N' THEN TRY_CAST(parts[2] AS DOUBLE) END AS averageRating,
    CASE WHEN error IS NULL THEN TRY_CAST(parts[3] AS BIGINT) END AS numVotes,
    error
  FROM parsed),
ing AS (SELECT file_name, line_no, feed_day, tconst, averageRating, numVotes FROM typed WHERE error IS NULL),
per_day AS (
  SELECT tconst, feed_day, numVotes FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY tconst, feed_day ORDER BY line_no DESC, file_name DESC) AS k
    FROM ing WHERE numVotes IS NOT NULL) WHERE k = 1)
SELECT tconst, feed_day, numVotes,
       LAG(feed_day) OVER (PARTITION BY tconst ORDER BY feed_day) AS prev_day,
       LAG(numVotes) OVER (PARTITION BY tconst ORDER BY feed_day) AS prev_votes,
       numVotes - LAG(numVotes) OVER (PARTITION BY tconst ORDER BY feed_day) AS gain
FROM per_day
