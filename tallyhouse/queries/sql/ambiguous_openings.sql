SELECT client, date, ingested_at, count(*) AS tied_rows, count(DISTINCT [counters]) AS versions
FROM valid
SEMI JOIN (SELECT * FROM valid WHERE opens) openings USING (client, ingested_at)
GROUP BY ALL
HAVING versions >= 2
