SELECT response_id, firm_id, fetched_at, http_status, reason
FROM checked_responses
WHERE reason IS NOT NULL
