-- For each feed day, the ten best titles with ratings as they stood at the end of that day.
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
days AS (SELECT DISTINCT feed_day AS d FROM ing),
base AS (SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings),
as_of AS (
  SELECT d, tconst, averageRating, numVotes FROM (
    SELECT days.d, i.tconst, i.averageRating, i.numVotes,
           ROW_NUMBER() OVER (PARTITION BY days.d, i.tconst
                              ORDER BY i.feed_day DESC, i.line_no DESC, i.file_name DESC) AS k
    FROM days JOIN ing i ON i.feed_day <= days.d) WHERE k = 1),
state AS (
  SELECT days.d, b.tconst, b.averageRating, b.numVotes FROM days CROSS JOIN base b
  WHERE NOT EXISTS (SELECT 1 FROM as_of a WHERE a.d = days.d AND a.tconst = b.tconst)
  UNION ALL SELECT d, tconst, averageRating, numVotes FROM as_of),
scored AS (
  SELECT d, tconst, (numVotes / AVG(CAST(numVotes AS DOUBLE)) OVER (PARTITION BY d)) * averageRating AS rankingScore
  FROM state WHERE numVotes >= 500),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY d ORDER BY rankingScore DESC NULLS LAST, tconst) AS position FROM scored)
SELECT d AS feed_day, CAST(position AS INTEGER) AS position, tconst, rankingScore FROM ranked WHERE position <= 10
