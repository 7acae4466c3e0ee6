-- Profiles after applying, per profile, the highest-seq decision matching only it.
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
single AS (
  SELECT queteur_registration_token, min(uid) AS uid FROM queteurs
  GROUP BY queteur_registration_token HAVING count(*) = 1
),
applied AS (
  SELECT s.uid, d.* FROM decisions d JOIN single s USING (queteur_registration_token)
  WHERE d.status = 'ok'
),
w AS (SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1),
p AS (
  SELECT q.*, w.seq AS wseq, w.registration_approved AS n_appr, w.reject_reason AS n_reason,
    w.queteur_id AS n_q, w.ul_id AS n_ul, w.secteur AS n_sect,
    coalesce(w.seq IS NOT NULL AND (q.approval_seq IS NULL OR q.approval_seq < w.seq), false) AS hit
  FROM queteurs q LEFT JOIN w ON w.uid = q.uid
)
SELECT uid,
  CASE WHEN hit THEN n_ul ELSE TRY_CAST(NULLIF(regexp_extract(ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) END AS ul_id,
  CASE WHEN hit THEN n_q ELSE TRY_CAST(NULLIF(regexp_extract(queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) END AS queteur_id,
  CASE WHEN hit THEN n_sect ELSE secteur END AS secteur,
  CASE WHEN hit THEN n_appr ELSE registration_approved END AS registration_approved,
  CASE WHEN hit THEN n_reason ELSE reject_reason END AS reject_reason,
  queteur_registration_token,
  CASE WHEN hit THEN wseq ELSE approval_seq END AS approval_seq
FROM p
