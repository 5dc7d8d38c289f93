-- Per title, credit counts of the main categories, the rest and the total.
SELECT tconst,
  COUNT(*) FILTER (WHERE category = 'actor') AS actor,
  COUNT(*) FILTER (WHERE category = 'actress') AS actress,
  COUNT(*) FILTER (WHERE category = 'self') AS self,
  COUNT(*) FILTER (WHERE category = 'director') AS director,
  COUNT(*) FILTER (WHERE category = 'writer') AS writer,
  COUNT(*) FILTER (WHERE category = 'producer') AS producer,
  COUNT(*) FILTER (WHERE category IS NULL OR category NOT IN ('actor','actress','self','director','writer','producer')) AS other,
  COUNT(*) AS total
FROM title_principals GROUP BY tconst
