-- Requests equal in every column but the id, NULL equal to NULL.
SELECT min(request_id) AS first_request_id, list(request_id ORDER BY request_id) AS request_ids,
  count(*) AS copies
FROM registration_requests
GROUP BY uid, sign_in_provider, first_name, last_name, email, nivol, mobile, ul_registration_token,
  benevole_referent, man, secteur, birthdate
HAVING count(*) > 1
