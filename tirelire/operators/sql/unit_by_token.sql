-- The unit whose settings carry the requested token in either column.
WITH r AS (
  SELECT request_id, token,
    coalesce(length(token) = 36 AND length(token) - length(replace(token, '-', '')) = 4, false) AS valid
  FROM lookup_requests WHERE endpoint = 'unit_by_token'
),
m AS (
  SELECT r.request_id, s.id AS settings_id, s.token_benevole, s.token_benevole_1j, s.ul_id,
    u.name, u.phone, u.latitude, u.longitude, u.address, u.postal_code, u.city, u.email
  FROM r JOIN ul_settings s ON (s.token_benevole = r.token OR s.token_benevole_1j = r.token)
         JOIN ul u ON u.id = s.ul_id
  WHERE r.valid
),
n AS (SELECT request_id, count(*) AS k FROM m GROUP BY request_id)
SELECT r.request_id,
  CASE WHEN NOT r.valid THEN 'invalid_token' WHEN n.k IS NULL THEN 'not_found'
       WHEN n.k > 1 THEN 'ambiguous' ELSE 'ok' END AS status,
  m.settings_id, m.token_benevole, m.token_benevole_1j, m.ul_id, m.name, m.phone, m.latitude,
  m.longitude, m.address, m.postal_code, m.city, m.email
FROM r LEFT JOIN n ON n.request_id = r.request_id
       LEFT JOIN m ON m.request_id = r.request_id AND n.k = 1
