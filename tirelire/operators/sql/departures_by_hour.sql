-- Per unit and hour of departure, live departures.
SELECT ul_id, CAST(hour(depart) AS INTEGER) AS hour, count(*) AS departures
FROM tronc_queteur WHERE deleted = false AND depart IS NOT NULL
GROUP BY ALL
