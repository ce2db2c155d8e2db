WITH texts AS (
    SELECT doc_id, text, FALSE AS is_target FROM documents
    UNION ALL
    SELECT NULL, text, TRUE FROM benchmark
), words AS (
    SELECT doc_id, is_target,
           unnest(regexp_extract_all($lower_case_text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), buckets AS (
    SELECT hash_key AS word, $crc32_of_key % 10000 AS bucket
    FROM (SELECT DISTINCT word AS hash_key FROM words)
), features AS (
    SELECT doc_id, is_target, bucket FROM words JOIN buckets USING (word)
), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    )) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features,
           coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5) / 4294967296 AS draw
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scores AS (
    SELECT * EXCLUDE (draw), weight + floor(-1000 * ln(-ln(draw)))::BIGINT AS score FROM weights
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
