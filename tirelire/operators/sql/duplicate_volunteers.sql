-- Every volunteer record with the smallest id reachable over shared logins and membership numbers.
WITH RECURSIVE k AS (
  SELECT id, 'uid' AS kind, firebase_uid AS key FROM queteur WHERE firebase_uid <> ''
  UNION ALL
  SELECT id, 'nivol', upper(trim(nivol)) FROM queteur WHERE trim(nivol) <> ''
),
link AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b USING (kind, key)),
reach AS (
  SELECT id AS a, id AS b FROM queteur
  UNION
  SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b
),
person AS (SELECT a AS queteur_id, min(b) AS person_id, count(DISTINCT b) AS records FROM reach GROUP BY a)
SELECT * FROM person
