SELECT * REPLACE (CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope)
FROM (
  SELECT client, source,
    count(*) AS days,
    avg(value) AS mean_value,
    (days * sum(x * value) - sum(x) * sum(value)) / (days * sum(x * x) - sum(x) * sum(x)) AS slope
  FROM (SELECT *, (date - DATE '1970-01-01')::HUGEINT AS x FROM daily_values)
  WHERE kind = 'backlog'
  GROUP BY client, source
  HAVING days >= 7
)
