-- The 100 names with the most resolved credits.
WITH g AS (
  SELECT n.primaryName, COUNT(*) AS credits, COUNT(DISTINCT p.nconst) AS people
  FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
  WHERE n.primaryName IS NOT NULL GROUP BY n.primaryName)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY credits DESC, primaryName) AS INTEGER) AS position, primaryName, credits, people
FROM g ORDER BY credits DESC, primaryName LIMIT 100
