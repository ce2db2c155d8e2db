WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
measured AS (SELECT page_id, strlen(payload) AS payload_bytes,
                    CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
                    min(page_id) OVER (PARTITION BY payload) AS original
             FROM payloads)
SELECT page_id, payload_bytes,
       -- Base32 writes every five bits as one of these characters.
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                               CAST('0b' || substr(bits, place, 5) AS INTEGER) + 1, 1)
                        FOR place IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM measured
