SELECT client, ingested_at, date + 1 AS date, cells.* FROM valid WHERE closes
