-- Units with a start date, oldest first.
SELECT *, CAST(row_number() OVER (ORDER BY date_demarrage_rcq, id) AS INTEGER) AS position
FROM ul WHERE date_demarrage_rcq IS NOT NULL
