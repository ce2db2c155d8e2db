-- The digests, straight from the rows. The formatted length is that of the default template: the
-- texts and each message's role, one backslash per control string in them, and the markup.
WITH plain AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
           '<\\*(s>|/s>|sep>)|\[\\*/?INST\]' AS control
    FROM conversations
), turns AS (
    SELECT *, row_number() OVER in_order AS place,
           role IS DISTINCT FROM lag(role) OVER in_order AS opens_message,
           length(role) + len(regexp_extract_all(role, control)) AS role_chars,
           length(text) + len(regexp_extract_all(text, control)) AS text_chars
    FROM plain WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS lines,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS learned,
           sum(text_chars + if(
               opens_message, role_chars + length('[INST][/INST]</s>'), length('<sep>')
           )) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(learned) AS loss_chars,
       sha256(learned) AS loss_sha256, (length('<s>') + chars)::BIGINT AS formatted_chars
FROM joined
