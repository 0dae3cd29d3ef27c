WITH texts AS (
    SELECT false AS is_item, doc_id AS id, row_number() OVER () AS row_no, text FROM documents
    UNION ALL
    SELECT true, item_id, 0, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT is_item, id, row_no, term, count(*) AS tf
    FROM (
        SELECT is_item, id, row_no, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, row_no, term, tf,
        count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY row_no) AS n,
        sum(tf) OVER () AS n_terms,
        (SELECT count(DISTINCT row_no) FROM terms WHERE NOT is_item) AS n_documents
    FROM terms
    WHERE NOT is_item
), scores AS (
    SELECT items.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf // (1000 * postings.tf + 20 * (50 + 50 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM (FROM terms WHERE is_item) AS items JOIN postings USING (term)
    GROUP BY items.id, doc_id, postings.row_no
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
