SELECT client, now.date, source, now.value,
  now.value - max(past.value) FILTER (past.date = now.date - 1) AS day_change,
  now.value - max(past.value) FILTER (past.date = now.date - 7) AS week_change,
  avg(past.value) FILTER (past.date > now.date - 7) AS mean_7d
FROM daily_values now
JOIN daily_values past USING (client, source)
WHERE past.date BETWEEN now.date - 7 AND now.date
GROUP BY client, now.date, source, now.value
