-- Names in NFC with spacing folded; whether the clean name differs from the raw one.
WITH c AS (
  SELECT nconst, primaryName, NULLIF(trim(regexp_replace(nfc_normalize(primaryName), '\s+', ' ', 'g')), '') AS clean_name
  FROM name_basics)
SELECT nconst, primaryName, clean_name, clean_name IS DISTINCT FROM primaryName AS changed FROM c
