WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS shingle
    FROM (
        SELECT doc_id, words, unnest(generate_series(1, greatest(1, len(words) - 2))) AS place
        FROM texts
        WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared
    JOIN sizes AS one ON one.doc_id = shared.doc_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 90 * (one.n_shingles + other.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
