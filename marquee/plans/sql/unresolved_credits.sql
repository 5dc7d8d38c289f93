-- Credit rows whose person has no row in name_basics.
SELECT tconst, ordering, nconst, category FROM title_principals p
WHERE NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = p.nconst)
