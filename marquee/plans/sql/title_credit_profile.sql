-- Per credited title: rows, people, names, unknown people and repeated rows.
SELECT p.tconst, COUNT(*) AS credit_rows, COUNT(DISTINCT p.nconst) AS people,
       COUNT(DISTINCT n.primaryName) AS names,
       COUNT(DISTINCT CASE WHEN n.nconst IS NULL THEN p.nconst END) AS unknown_people,
       COUNT(*) - COUNT(DISTINCT (p.tconst, p.ordering, p.nconst, p.category, p.job, p.characters)) AS repeated_rows
FROM title_principals p LEFT JOIN name_basics n ON p.nconst = n.nconst
GROUP BY p.tconst
