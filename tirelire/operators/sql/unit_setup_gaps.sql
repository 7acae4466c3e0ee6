-- Per unit, what it has set up.
SELECT u.id AS ul_id, u.date_demarrage_rcq IS NOT NULL AS enabled,
  (SELECT count(*) FROM ul_settings s WHERE s.ul_id = u.id) AS settings_rows,
  (SELECT count(*) FROM ul_prefs p
   WHERE TRY_CAST(NULLIF(regexp_extract(p.ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) = u.id) AS prefs_documents,
  (SELECT count(*) FROM yearly_goal g WHERE g.ul_id = u.id AND g.year = 2026) AS goal_rows_2026,
  (SELECT count(*) FROM point_quete p WHERE p.ul_id = u.id) AS points
FROM ul u
