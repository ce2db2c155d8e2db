WITH words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all($lower_case_text, '[a-zÀ-ÿ]+')) AS word FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), gaps AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS shortened
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), deletions AS (
    SELECT word, shortened FROM gaps WHERE shortened IN (SELECT word FROM words)
), near (word, partner) AS (
    SELECT own.word, other.word
    FROM gaps AS own JOIN gaps AS other USING (place, shortened) WHERE own.word != other.word
    UNION SELECT word, shortened FROM deletions
    UNION SELECT shortened, word FROM deletions
), nearest AS (
    SELECT near.word, count(*) AS n_near, first(partner ORDER BY n DESC, partner) AS best,
           max(n) AS best_n
    FROM near JOIN words ON words.word = partner GROUP BY near.word
), forms AS (
    SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN nearest USING (word)
), roots AS (
    WITH RECURSIVE reached AS (
        SELECT word, word AS root FROM forms WHERE form IS NULL
        UNION ALL
        SELECT forms.word, root FROM forms JOIN reached ON form = reached.word
    )
    SELECT * FROM reached
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
