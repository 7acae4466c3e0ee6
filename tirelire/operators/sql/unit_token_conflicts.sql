-- Tokens carried by more than one settings row, in either column.
WITH t AS (
  SELECT DISTINCT id, ul_id, token FROM (
    SELECT id, ul_id, token_benevole AS token FROM ul_settings
    UNION ALL SELECT id, ul_id, token_benevole_1j FROM ul_settings
  ) WHERE token IS NOT NULL
)
SELECT token, list(DISTINCT id ORDER BY id) AS settings_ids,
  coalesce(list(DISTINCT ul_id ORDER BY ul_id) FILTER (WHERE ul_id IS NOT NULL), []) AS ul_ids
FROM t GROUP BY token HAVING count(DISTINCT id) > 1
