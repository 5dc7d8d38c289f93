-- Per region (null included): alias rows, distinct titles, distinct labels and sorted languages.
SELECT region, COUNT(*) AS alias_rows, COUNT(DISTINCT titleId) AS titles, COUNT(DISTINCT title) AS labels,
       COALESCE(list_sort(list_distinct(list(language) FILTER (WHERE language IS NOT NULL))), []) AS languages
FROM title_akas GROUP BY region
