-- Volunteers eligible for the id copy, by unit (NULL first) then id.
SELECT id, ul_id, nivol, firebase_uid,
  row_number() OVER (ORDER BY ul_id NULLS FIRST, id) AS position
FROM queteur
WHERE firebase_uid IS NOT NULL AND id > 0 AND octet_length(encode(nivol)) >= 1 AND active
