-- Walks each volunteer's referent links until a missing link or a repeat.
WITH RECURSIVE walk(start, cur, depth, seen, cyc) AS (
  SELECT id, id, 0, [id], false FROM queteur
  UNION ALL
  SELECT w.start, n.id, w.depth + 1, list_append(w.seen, n.id), list_contains(w.seen, n.id)
  FROM walk w JOIN queteur q ON q.id = w.cur JOIN queteur n ON n.id = q.referent_volunteer
  WHERE NOT w.cyc
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY depth DESC) = 1)
SELECT start AS queteur_id,
  CASE WHEN cyc THEN NULL ELSE cur END AS root_id,
  CASE WHEN cyc THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
  cyc AS in_cycle
FROM last
