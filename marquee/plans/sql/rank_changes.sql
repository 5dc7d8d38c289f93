-- Titles placed in the first hundred before or after the feed merge, with both positions.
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
latest AS (
  SELECT tconst, averageRating, numVotes, feed_day FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY tconst ORDER BY feed_day DESC, line_no DESC, file_name DESC) AS k
    FROM ing) WHERE k = 1),
base AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings),
merged AS (
  SELECT COALESCE(l.tconst, b.tconst) AS tconst,
         CASE WHEN l.tconst IS NOT NULL THEN l.averageRating ELSE b.averageRating END AS averageRating,
         CASE WHEN l.tconst IS NOT NULL THEN l.numVotes ELSE b.numVotes END AS numVotes,
         CASE WHEN l.tconst IS NOT NULL THEN 'feed' ELSE 'dump' END AS source,
         l.feed_day
  FROM base b FULL OUTER JOIN latest l ON b.tconst = l.tconst),
old_e AS (SELECT * FROM base WHERE numVotes >= 500),
new_e AS (SELECT * FROM merged WHERE numVotes >= 500),
old_p AS (
  SELECT tconst, ROW_NUMBER() OVER (ORDER BY (numVotes / (SELECT AVG(CAST(numVotes AS DOUBLE)) FROM old_e)) * averageRating DESC NULLS LAST, tconst) AS p
  FROM old_e),
new_p AS (
  SELECT tconst, ROW_NUMBER() OVER (ORDER BY (numVotes / (SELECT AVG(CAST(numVotes AS DOUBLE)) FROM new_e)) * averageRating DESC NULLS LAST, tconst) AS p
  FROM new_e)
SELECT COALESCE(o.tconst, n.tconst) AS tconst, o.p AS old_position, n.p AS new_position, o.p - n.p AS moved
FROM old_p o FULL OUTER JOIN new_p n ON o.tconst = n.tconst
WHERE o.p <= 100 OR n.p <= 100
