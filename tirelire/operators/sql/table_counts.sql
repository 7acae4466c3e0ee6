-- Number of sessions, deleted included, and of app profiles.
SELECT (SELECT count(*) FROM tronc_queteur) AS nb_tq, (SELECT count(*) FROM queteurs) AS queteur_collection_size
