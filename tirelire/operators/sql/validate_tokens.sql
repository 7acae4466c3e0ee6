-- Shape of each unit-token request: 36 characters with exactly 4 hyphens.
SELECT request_id, token,
  coalesce(length(token) = 36 AND length(token) - length(replace(token, '-', '')) = 4, false) AS valid
FROM lookup_requests WHERE endpoint = 'unit_by_token'
