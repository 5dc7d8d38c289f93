-- Every credited title with all resolved names, most credited first.
WITH counts AS (
  SELECT p.tconst, n.primaryName, COUNT(*) AS cnt
  FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
  GROUP BY p.tconst, n.primaryName)
SELECT tconst,
       list(struct_pack(primaryName := primaryName, count := cnt)
            ORDER BY cnt DESC, primaryName ASC NULLS FIRST) AS people
FROM counts GROUP BY tconst
