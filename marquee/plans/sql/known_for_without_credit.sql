-- Listed known-for titles without a credit for the person.
WITH listed AS (
  SELECT DISTINCT nconst, trim(unnest(string_split(knownForTitles, ','))) AS tconst
  FROM name_basics WHERE knownForTitles IS NOT NULL)
SELECT l.nconst, l.tconst, l.tconst IN (SELECT tconst FROM title_basics) AS in_catalog
FROM listed l
WHERE l.tconst <> ''
  AND NOT EXISTS (SELECT 1 FROM title_principals p WHERE p.nconst = l.nconst AND p.tconst = l.tconst)
