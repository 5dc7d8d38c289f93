-- Every eligible rating row with a title row, enriched as in the report.
WITH eligible AS (
  SELECT tconst, numVotes, averageRating FROM title_ratings WHERE numVotes >= 500),
mean AS (SELECT CAST(SUM(numVotes) AS DOUBLE) / COUNT(numVotes) AS m FROM eligible),
scored AS (
  SELECT tconst, (numVotes / (SELECT m FROM mean)) * averageRating AS rankingScore FROM eligible),
counts AS (
  SELECT p.tconst, n.primaryName, COUNT(*) AS cnt
  FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
  GROUP BY p.tconst, n.primaryName),
lists AS (
  SELECT tconst,
         list_filter(list(struct_pack(primaryName := primaryName, count := cnt)
                          ORDER BY cnt DESC, primaryName ASC NULLS FIRST),
                     lambda x: x.count > 1) AS mostCreditedPersons
  FROM counts GROUP BY tconst),
alts AS (
  SELECT titleId, list_sort(list_distinct(list(title))) AS differentTitles
  FROM title_akas GROUP BY titleId)
SELECT s.tconst, b.primaryTitle, s.rankingScore, l.mostCreditedPersons, a.differentTitles
FROM scored s
JOIN title_basics b ON s.tconst = b.tconst
LEFT JOIN lists l ON s.tconst = l.tconst
LEFT JOIN alts a ON s.tconst = a.titleId
