SELECT client, read_at, max(COLUMNS(* EXCLUDE (client, read_at)))
FROM (SELECT client, ingested_at AS read_at, cells.* FROM valid)
GROUP BY client, read_at
