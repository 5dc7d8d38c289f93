-- Display labels with spacing folded and a status: missing, blank, long, changed or ok.
WITH c AS (
  SELECT tconst, primaryTitle, NULLIF(trim(regexp_replace(nfc_normalize(primaryTitle), '\s+', ' ', 'g')), '') AS label
  FROM title_basics)
SELECT tconst, label,
  CASE WHEN primaryTitle IS NULL THEN 'missing' WHEN label IS NULL THEN 'blank'
       WHEN length(label) > 200 THEN 'long' WHEN label <> primaryTitle THEN 'changed' ELSE 'ok' END AS status
FROM c
