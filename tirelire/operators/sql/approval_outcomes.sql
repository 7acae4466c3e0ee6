-- One outcome per approval message: matched profiles by exact token.
WITH d AS (SELECT DISTINCT seq, data FROM approval_messages),
b AS (SELECT seq, try(decode(from_base64(data))) AS body FROM d),
j AS (
  SELECT seq, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body FROM b
),
t AS (
  SELECT seq,
    CASE WHEN json_type(body, '$.id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract_string(body, '$.id') END AS id,
    CASE WHEN json_type(body, '$.ul_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
         THEN json_extract_string(body, '$.ul_id') END AS ul_text,
    CASE WHEN json_type(body, '$.secteur') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(body, '$.secteur') AS INTEGER) END AS secteur,
    CASE WHEN json_type(body, '$.registration_approved') = 'BOOLEAN'
         THEN CAST(json_extract_string(body, '$.registration_approved') AS BOOLEAN) END AS registration_approved,
    CASE WHEN json_type(body, '$.reject_reason') = 'VARCHAR'
         THEN json_extract_string(body, '$.reject_reason') END AS reject_reason,
    CASE WHEN json_type(body, '$.queteur_registration_token') = 'VARCHAR'
         THEN json_extract_string(body, '$.queteur_registration_token') END AS queteur_registration_token,
    body IS NOT NULL AS is_object
  FROM j
),
v AS (
  SELECT *, is_object AND id IS NOT NULL AND registration_approved IS NOT NULL
            AND queteur_registration_token IS NOT NULL AS ok
  FROM t
),
decisions AS (
SELECT seq,
  CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
  CASE WHEN ok THEN id END AS id,
  CASE WHEN ok THEN TRY_CAST(NULLIF(regexp_extract(id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) END AS queteur_id,
  CASE WHEN ok THEN TRY_CAST(NULLIF(regexp_extract(ul_text, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) END AS ul_id,
  CASE WHEN ok THEN secteur END AS secteur,
  CASE WHEN ok THEN registration_approved END AS registration_approved,
  CASE WHEN ok THEN reject_reason END AS reject_reason,
  CASE WHEN ok THEN queteur_registration_token END AS queteur_registration_token
FROM v
),
m AS (
  SELECT d.seq, list(p.uid ORDER BY p.uid) FILTER (WHERE p.uid IS NOT NULL) AS uids, count(p.uid) AS k
  FROM decisions d LEFT JOIN queteurs p ON p.queteur_registration_token = d.queteur_registration_token
  WHERE d.status = 'ok'
  GROUP BY d.seq
)
SELECT d.seq,
  CASE WHEN d.status = 'malformed' THEN 'malformed' WHEN m.k = 0 THEN 'not_found'
       WHEN m.k = 1 THEN 'applied' ELSE 'ambiguous' END AS status,
  CASE WHEN d.status = 'malformed' THEN NULL ELSE coalesce(m.uids, []::VARCHAR[]) END AS matched_uids
FROM decisions d LEFT JOIN m ON m.seq = d.seq
