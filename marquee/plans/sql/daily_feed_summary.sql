-- Per feed day: files, late files, valid lines and distinct titles.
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
per_file AS (
  SELECT file_name, COUNT(DISTINCT delivered_at) AS deliveries, MIN(delivered_at) AS first_delivered_at
  FROM ratings_feed GROUP BY file_name),
lines AS (SELECT file_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE error IS NULL) AS valid FROM typed GROUP BY file_name),
manifest AS (
  SELECT p.file_name,
         CAST(strptime(regexp_extract(p.file_name, '\.([0-9]{8})\.', 1), '%Y%m%d') AS DATE) AS feed_day,
         p.deliveries, p.first_delivered_at,
         COALESCE(l.lines, 0) AS lines, COALESCE(l.valid, 0) AS valid
  FROM per_file p LEFT JOIN lines l ON p.file_name = l.file_name),
ing AS (SELECT * FROM typed WHERE error IS NULL),
f AS (
  SELECT feed_day, COUNT(*) AS files,
         COUNT(*) FILTER (WHERE first_delivered_at >= CAST(feed_day + INTERVAL 1 DAY AS TIMESTAMP)) AS late_files
  FROM manifest GROUP BY feed_day),
l AS (SELECT feed_day, COUNT(*) AS valid_lines, COUNT(DISTINCT tconst) AS titles FROM ing GROUP BY feed_day)
SELECT f.feed_day, f.files, f.late_files, COALESCE(l.valid_lines, 0) AS valid_lines, COALESCE(l.titles, 0) AS titles
FROM f LEFT JOIN l ON f.feed_day = l.feed_day
