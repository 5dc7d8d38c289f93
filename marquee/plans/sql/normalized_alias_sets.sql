-- Per title, the sorted distinct folded labels and the count of distinct raw labels.
WITH f AS (
  SELECT titleId, title, lower(NULLIF(trim(regexp_replace(nfc_normalize(title), '\s+', ' ', 'g')), '')) AS norm
  FROM title_akas)
SELECT titleId,
       COALESCE(list_sort(list_distinct(list(norm) FILTER (WHERE norm IS NOT NULL))), []) AS labels,
       COUNT(DISTINCT title) AS raw_labels
FROM f GROUP BY titleId
