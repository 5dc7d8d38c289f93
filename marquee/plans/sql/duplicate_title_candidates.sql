-- Pairs of titles with a folded label and a person in common, and years at most one apart.
WITH raw AS (
  SELECT tconst, primaryTitle AS label FROM title_basics
  UNION SELECT tconst, originalTitle FROM title_basics
  UNION SELECT titleId, title FROM title_akas),
names AS (
  SELECT DISTINCT tconst, lower(NULLIF(trim(regexp_replace(nfc_normalize(label), '\s+', ' ', 'g')), '')) AS label FROM raw),
labelled AS (
  SELECT n.tconst, n.label, b.startYear, b.titleType
  FROM names n JOIN title_basics b ON b.tconst = n.tconst
  WHERE n.label IS NOT NULL AND b.startYear IS NOT NULL),
same_label AS (
  SELECT a.tconst AS tconst_a, b.tconst AS tconst_b, a.titleType = b.titleType AS same_type, COUNT(*) AS shared_labels
  FROM labelled a JOIN labelled b ON a.label = b.label AND a.tconst < b.tconst AND ABS(a.startYear - b.startYear) <= 1
  GROUP BY ALL),
people AS (SELECT DISTINCT tconst, nconst FROM title_principals)
SELECT s.tconst_a, s.tconst_b, s.shared_labels, COUNT(*) AS shared_people, s.same_type
FROM same_label s JOIN people p ON p.tconst = s.tconst_a JOIN people q ON q.tconst = s.tconst_b AND q.nconst = p.nconst
GROUP BY s.tconst_a, s.tconst_b, s.shared_labels, s.same_type
