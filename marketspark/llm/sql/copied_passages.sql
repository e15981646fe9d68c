WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), copied AS (
    SELECT doc_id, place FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS is_cut FROM copied
)
SELECT doc_id, count(word) AS n_words, count(is_cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_cut IS NULL), ''))
           AS kept_sha256
FROM documents
LEFT JOIN numbered USING (doc_id)
LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
