WITH members AS (
  SELECT *, date_trunc('week', min(date) OVER (PARTITION BY client))::DATE AS cohort_week
  FROM client_days
)
SELECT cohort_week,
  ((date - cohort_week) // 7)::INTEGER AS weeks_later,
  cohort_size,
  count(DISTINCT client) AS retained,
  retained / cohort_size AS retention
FROM members
JOIN (SELECT cohort_week, count(DISTINCT client) AS cohort_size FROM members GROUP BY ALL)
  USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
