WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex_digest,
        max(page_id) OVER (PARTITION BY payload) AS original_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    -- Every five hexadecimal digits make four of base32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (CAST('0x' || substr(hex_digest, i // 4 * 5 + 1, 5) AS BIGINT) >> (15 - i % 4 * 5)) % 32]
        FOR i IN range(32)], '') AS payload_digest,
    CASE WHEN page_id IS DISTINCT FROM original_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id IS DISTINCT FROM original_id THEN original_id END AS refers_to
FROM payloads
