SELECT client, date, source, previous_closing, opening, opening - previous_closing AS difference
FROM (SELECT client, date, source, value AS opening FROM daily_values)
FULL JOIN (
  SELECT client, date + 1 AS date, source, value AS previous_closing
  FROM snapshot_values
  WHERE origin = 'history' AND closes
) USING (client, date, source)
SEMI JOIN (
  SELECT client, date FROM client_days INTERSECT SELECT client, date + 1 FROM client_days
) USING (client, date)
WHERE opening IS DISTINCT FROM previous_closing
