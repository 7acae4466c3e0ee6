-- Unit-years with several goal rows.
SELECT ul_id, year, count(*) AS goal_rows, list(id ORDER BY id) AS goal_ids,
  count(DISTINCT amount) AS distinct_amounts
FROM yearly_goal GROUP BY ul_id, year HAVING count(*) > 1
