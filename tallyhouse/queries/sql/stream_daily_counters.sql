SELECT client, ingested_at, date, cells.* FROM valid WHERE opens
