WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
    FROM worded
),
postings AS (SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_no, b.row_no, a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reachable (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets LEFT JOIN (SELECT doc_id, min(other_id) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
