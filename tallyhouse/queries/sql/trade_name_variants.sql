SELECT *,
  first(client) OVER (PARTITION BY normal_name ORDER BY snapshots DESC, client) AS preferred
FROM (
  SELECT clientAccount.tradeName AS client,
    trim(regexp_replace(lower(nfc_normalize(client)), '[ \t\r\n]+', ' ', 'g'), ' ') AS normal_name,
    count(*) AS snapshots
  FROM status_snapshots
  WHERE client IS NOT NULL
  GROUP BY client
)
QUALIFY count(*) OVER (PARTITION BY normal_name) >= 2
