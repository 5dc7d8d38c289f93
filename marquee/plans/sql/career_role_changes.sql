-- Per ordered pair of categories, the people who took up the second in a later year than the first.
WITH first_years AS (
  SELECT p.nconst, p.category, MIN(b.startYear) AS y
  FROM title_principals p JOIN title_basics b ON p.tconst = b.tconst
  WHERE b.startYear IS NOT NULL GROUP BY ALL)
SELECT a.category AS from_category, b.category AS to_category, COUNT(*) AS people, AVG(b.y - a.y) AS mean_years
FROM first_years a JOIN first_years b ON a.nconst = b.nconst AND a.y < b.y
GROUP BY ALL
