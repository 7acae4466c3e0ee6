-- Each volunteer-details request answered with the volunteer matching both ids and its unit.
WITH ident AS (
  SELECT r.request_id, p.uid AS puid,
    TRY_CAST(NULLIF(regexp_extract(p.ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pul,
    TRY_CAST(NULLIF(regexp_extract(p.queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pq
  FROM lookup_requests r LEFT JOIN queteurs p ON p.uid = r.uid
  WHERE r.endpoint = 'volunteer_details'
),
cand AS (
  SELECT q.*, u.name AS ul_name, u.latitude AS ul_latitude, u.longitude AS ul_longitude,
    u.phone AS ul_phone, u.email AS ul_email, u.address AS ul_address,
    u.postal_code AS ul_postal_code, u.city AS ul_city
  FROM queteur q JOIN ul u ON u.id = q.ul_id
)
SELECT i.request_id,
  CASE WHEN i.puid IS NULL THEN 'no_profile' WHEN c.id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
  c.id, c.email, c.first_name, c.last_name, c.secteur, c.nivol, c.mobile, c.created, c.updated,
  c.ul_id, c.active, c.man, c.birthdate, c.qr_code_printed, c.referent_volunteer,
  c.anonymization_token, c.anonymization_date, c.ul_name, c.ul_latitude, c.ul_longitude,
  c.ul_phone, c.ul_email, c.ul_address, c.ul_postal_code, c.ul_city
FROM ident i LEFT JOIN cand c ON c.id = i.pq AND c.ul_id = i.pul
