-- (title, person) pairs with two or more distinct role categories.
SELECT tconst, nconst, list_sort(list_distinct(list(category))) AS categories, COUNT(*) AS credit_rows
FROM title_principals GROUP BY tconst, nconst HAVING COUNT(DISTINCT category) >= 2
