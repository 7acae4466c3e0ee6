-- Profiles with ids parsed leniently from text and the snapshot time read as UTC.
SELECT uid,
  TRY_CAST(NULLIF(regexp_extract(ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS ul_id,
  TRY_CAST(NULLIF(regexp_extract(queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS queteur_id,
  secteur, registration_approved, reject_reason, queteur_registration_token, approval_seq,
  CAST(len(historiqueTQ) AS INTEGER) AS history_size,
  try_strptime(historiqueTQLastUpdate, '%Y-%m-%dT%H:%M:%S.%gZ') AS history_updated
FROM queteurs
