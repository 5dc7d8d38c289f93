-- Pairs of people sharing at least three distinct titles.
WITH pt AS (SELECT DISTINCT nconst, tconst FROM title_principals)
SELECT a.nconst AS person_a, b.nconst AS person_b, COUNT(*) AS shared
FROM pt a JOIN pt b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst HAVING COUNT(*) >= 3
