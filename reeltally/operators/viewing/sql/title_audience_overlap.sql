WITH seen AS (SELECT DISTINCT user_id, title_id FROM activity
              WHERE user_id IS NOT NULL AND play_start IS NOT NULL
                AND title_id IN (SELECT title_id FROM titles)),
sized AS (SELECT *, count(*) OVER (PARTITION BY title_id) AS viewers FROM seen),
shared AS (SELECT a.title_id, b.title_id AS other_title_id, count(*) AS shared_viewers,
                  count(*) / (a.viewers + b.viewers - count(*)) AS similarity
           FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.title_id != b.title_id
           GROUP BY a.title_id, b.title_id, a.viewers, b.viewers)
SELECT title_id, CAST(row_number() OVER most_alike AS INTEGER) AS place,
       other_title_id, shared_viewers, similarity
FROM shared
WINDOW most_alike AS (PARTITION BY title_id
                      ORDER BY similarity DESC, shared_viewers DESC, other_title_id)
QUALIFY place <= 10
