SELECT client, ingested_at, date, entry.source, entry.count
FROM valid
LEFT JOIN unnest(counters) AS entries (entry) ON true
WHERE opens
