-- Live sessions per volunteer and year.
SELECT queteur_id, CAST(year(depart) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS number_of_tronc_queteur
FROM tronc_queteur WHERE deleted = false
GROUP BY queteur_id, year(depart)
