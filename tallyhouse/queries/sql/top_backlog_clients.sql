SELECT date,
  (row_number() OVER (PARTITION BY date ORDER BY backlog DESC, client))::INTEGER AS position,
  client, backlog,
  backlog / sum(backlog) OVER (PARTITION BY date) AS share
FROM backlogs
WHERE opens AND backlog > 0
QUALIFY position <= 20
