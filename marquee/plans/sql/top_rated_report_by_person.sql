-- The flagship report with contributors counted per person id.
WITH eligible AS (
  SELECT tconst, numVotes, averageRating FROM title_ratings WHERE numVotes >= 500),
mean AS (SELECT CAST(SUM(numVotes) AS DOUBLE) / COUNT(numVotes) AS m FROM eligible),
scored AS (
  SELECT tconst, (numVotes / (SELECT m FROM mean)) * averageRating AS rankingScore FROM eligible),
winners AS (SELECT * FROM scored ORDER BY rankingScore DESC NULLS LAST, tconst LIMIT 10),
counts AS (
  SELECT p.tconst, p.nconst, n.primaryName, COUNT(*) AS cnt
  FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
  WHERE p.tconst IN (SELECT tconst FROM winners)
  GROUP BY p.tconst, p.nconst, n.primaryName),
lists AS (
  SELECT tconst,
         list_filter(list(struct_pack(nconst := nconst, primaryName := primaryName, count := cnt)
                          ORDER BY cnt DESC, nconst ASC),
                     lambda x: x.count > 1) AS contributors
  FROM counts GROUP BY tconst),
alts AS (
  SELECT titleId, list_sort(list_distinct(list(title))) AS differentTitles
  FROM title_akas WHERE titleId IN (SELECT tconst FROM winners) GROUP BY titleId)
SELECT w.tconst, b.primaryTitle, w.rankingScore, l.contributors, a.differentTitles
FROM winners w
JOIN title_basics b ON w.tconst = b.tconst
LEFT JOIN lists l ON w.tconst = l.tconst
LEFT JOIN alts a ON w.tconst = a.titleId
ORDER BY w.rankingScore DESC NULLS LAST, w.tconst
