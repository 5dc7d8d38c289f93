-- The distinct credit rows.
SELECT DISTINCT tconst, ordering, nconst, category, job, characters FROM title_principals
