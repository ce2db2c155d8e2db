-- The marks for a text's beginning and end hold a space, so that no word equals them.
WITH texts AS (
    SELECT doc_id, $crc32_of_key % 10 = 0 AS held_out,
           regexp_extract_all($lower_case_text, '[^\x20\x09-\x0D]+') || ['the end'] AS words
    FROM (SELECT *, doc_id::VARCHAR AS hash_key FROM documents)
), places AS (
    SELECT doc_id, held_out, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), tokens AS (
    SELECT *, lag(word, 1, 'the beginning') OVER in_text AS short_context,
           if(place > 1, lag(word, 2, 'the beginning') OVER in_text || ' ' || short_context, NULL)
               AS long_context
    FROM places WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), words AS (
    SELECT word, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY word
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) + 1 AS outcomes FROM words
), grams AS (
    SELECT size, context, word, count(*) AS seen
    FROM (
        SELECT unnest([2, 3]) AS size, unnest([short_context, long_context]) AS context, word
        FROM tokens WHERE NOT held_out
    )
    WHERE context IS NOT NULL GROUP BY ALL
), discounts AS (
    SELECT size,
           (count_if(seen = 1) + 1) / (count_if(seen = 1) + 2 * count_if(seen = 2) + 2) AS discount
    FROM grams GROUP BY size
), shares AS (
    -- The share without a word is the one that a context leaves to the shorter context.
    SELECT size, context, word,
           (seen - discount) / sum(seen) OVER (PARTITION BY size, context) AS share
    FROM grams JOIN discounts USING (size)
    UNION ALL
    SELECT size, context, NULL, discount * count(*) / sum(seen)
    FROM grams JOIN discounts USING (size) GROUP BY size, context, discount
), quantised AS (
    SELECT size, context, word,
           pow(10, -16 * pow(round(254 * sqrt(-log10(share) / 16)) / 254, 2)) AS share
    FROM shares
), looked_up AS (
    SELECT doc_id, held_out, seen, train_tokens,
           (coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * outcomes) AS of_one,
           coalesce(short_own, 0) + coalesce(short_left, 1) * of_one AS of_two,
           coalesce(long_own, 0) + coalesce(long_left, 1) * of_two AS of_three
    FROM tokens JOIN totals ON TRUE
    LEFT JOIN words USING (word)
    LEFT JOIN (
        SELECT context AS short_context, word, share AS short_own FROM quantised WHERE size = 2
    ) USING (short_context, word)
    LEFT JOIN (
        SELECT context AS long_context, word, share AS long_own FROM quantised WHERE size = 3
    ) USING (long_context, word)
    LEFT JOIN (
        SELECT context AS short_context, share AS short_left
        FROM quantised WHERE size = 2 AND word IS NULL
    ) USING (short_context)
    LEFT JOIN (
        SELECT context AS long_context, share AS long_left
        FROM quantised WHERE size = 3 AND word IS NULL
    ) USING (long_context)
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10(of_one)) AS base_score, sum(log10(least(of_three, 1))) AS score
FROM looked_up GROUP BY ALL
