-- Per word and title, how many distinct labels of the title have the word, and whether its primary one does.
WITH labels AS (
  SELECT tconst, primaryTitle AS label, TRUE AS is_primary FROM title_basics
  UNION ALL SELECT tconst, originalTitle, FALSE FROM title_basics
  UNION ALL SELECT titleId, title, FALSE FROM title_akas WHERE titleId IN (SELECT tconst FROM title_basics)),
once AS (SELECT tconst, label, BOOL_OR(is_primary) AS is_primary FROM labels WHERE label IS NOT NULL GROUP BY ALL),
words AS (
  SELECT tconst, is_primary,
         UNNEST(list_distinct(regexp_extract_all(lower(nfc_normalize(label)), '[\p{L}\p{M}\p{N}]+'))) AS word
  FROM once)
SELECT word, tconst, COUNT(*) AS labels, BOOL_OR(is_primary) AS in_primary FROM words GROUP BY word, tconst
