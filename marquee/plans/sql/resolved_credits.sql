-- Credit rows with their person's name; unknown people drop out.
SELECT p.tconst, p.ordering, p.nconst, p.category, n.primaryName
FROM title_principals p JOIN name_basics n ON p.nconst = n.nconst
