-- Per credited person, the first and last start year of their dated titles.
SELECT p.nconst, MIN(b.startYear) AS first_year, MAX(b.startYear) AS last_year,
       COUNT(DISTINCT p.tconst) AS dated_titles
FROM title_principals p JOIN title_basics b ON p.tconst = b.tconst
WHERE b.startYear IS NOT NULL GROUP BY p.nconst
