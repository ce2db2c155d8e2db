WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
           FROM documents),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                  generate_subscripts(words, 1) AS place
           FROM worded),
shingles AS (SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
             FROM placed
             WINDOW five AS (PARTITION BY doc_id ORDER BY place
                             ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
             QUALIFY place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (SELECT doc_id, doc_id AS other FROM documents
            UNION
            SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id,
       (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id
FROM documents d
