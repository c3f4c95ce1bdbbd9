WITH scaled AS (SELECT *, ln(1 + greatest(value, 0)::DOUBLE) AS level FROM daily_values)
SELECT a.source AS source_a, b.source AS source_b,
  count(*) AS pairs,
  CASE
    WHEN min(a.level) < max(a.level) AND min(b.level) < max(b.level) THEN corr(a.level, b.level)
  END AS correlation
FROM scaled a
JOIN scaled b USING (client, date)
WHERE a.source < b.source
GROUP BY ALL
