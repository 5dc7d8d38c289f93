-- Every title id with its distinct non-null alternative labels, ascending.
SELECT titleId, list_sort(list_distinct(list(title))) AS differentTitles
FROM title_akas GROUP BY titleId
