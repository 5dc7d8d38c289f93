-- Titles per type, with and without a rating row.
SELECT titleType, COUNT(*) AS titles,
       COUNT(*) FILTER (WHERE tconst IN (SELECT tconst FROM title_ratings)) AS rated,
       COUNT(*) FILTER (WHERE tconst NOT IN (SELECT tconst FROM title_ratings)) AS unrated
FROM title_basics GROUP BY titleType
