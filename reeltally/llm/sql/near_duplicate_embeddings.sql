WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
reached AS (SELECT vec_id, vec_id AS other FROM embeddings
            UNION
            SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
SELECT vec_id,
       (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached r
GROUP BY vec_id
