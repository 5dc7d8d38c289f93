-- Names held by two or more people, with their ids and distinct credited titles.
WITH g AS (
  SELECT primaryName, COUNT(*) AS people, list_sort(list(nconst)) AS nconsts
  FROM name_basics WHERE primaryName IS NOT NULL GROUP BY primaryName HAVING COUNT(*) >= 2)
SELECT g.primaryName, g.people, g.nconsts,
       (SELECT COUNT(DISTINCT p.tconst) FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
        WHERE n.primaryName = g.primaryName) AS titles
FROM g
