-- Per title with at least three people, the five titles with the highest people-set Jaccard >= 0.5.
WITH d AS (SELECT DISTINCT tconst, nconst FROM title_principals),
sz AS (SELECT tconst, COUNT(*) AS n FROM d GROUP BY tconst HAVING COUNT(*) >= 3),
d3 AS (SELECT d.* FROM d JOIN sz USING (tconst)),
inter AS (
  SELECT x.tconst AS a, y.tconst AS b, COUNT(*) AS i
  FROM d3 x JOIN d3 y ON x.nconst = y.nconst AND x.tconst <> y.tconst GROUP BY 1, 2),
sim AS (
  SELECT a, b, CAST(i AS DOUBLE) / (sa.n + sb.n - i) AS similarity
  FROM inter JOIN sz sa ON sa.tconst = a JOIN sz sb ON sb.tconst = b)
SELECT a AS tconst, CAST(pos AS INTEGER) AS position, b AS similar_tconst, similarity FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS pos FROM sim WHERE similarity >= 0.5)
WHERE pos <= 5
