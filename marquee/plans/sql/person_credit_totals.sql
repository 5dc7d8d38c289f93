-- Per credited person: credit rows, distinct titles, sorted categories.
SELECT p.nconst, n.primaryName, COUNT(*) AS credit_rows, COUNT(DISTINCT p.tconst) AS titles,
       list_sort(list_distinct(list(p.category))) AS categories
FROM title_principals p LEFT JOIN name_basics n ON p.nconst = n.nconst
GROUP BY p.nconst, n.primaryName
