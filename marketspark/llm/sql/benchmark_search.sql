WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), counted AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts WHERE id IS NOT NULL)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
           sum(tf) OVER (PARTITION BY id) AS n_own, count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), impacts AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n_own * n_docs // n_terms))) AS impact
    FROM postings, corpus
), scored AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM counted JOIN impacts USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 50
