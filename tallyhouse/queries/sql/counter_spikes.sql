SELECT client, date, source, value,
  count(*) OVER baseline AS baseline_days,
  median(value::DOUBLE) OVER baseline AS baseline_median
FROM daily_values
WHERE kind = 'backlog'
WINDOW baseline AS (
  PARTITION BY client, source ORDER BY date
  RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY value >= 20 AND value > 4 * baseline_median AND baseline_days >= 14
