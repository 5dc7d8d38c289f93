-- Resolved credit rows and distinct people per title and exact name.
SELECT p.tconst, n.primaryName, COUNT(*) AS credits, COUNT(DISTINCT p.nconst) AS people
FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
GROUP BY p.tconst, n.primaryName
