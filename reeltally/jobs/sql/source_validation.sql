WITH failures AS (
    SELECT 'users' AS table_name, count(*) AS checked_rows, map_entries(MAP {
        'user_id missing': count_if(user_id IS NULL),
        'created_at missing': count_if(created_at IS NULL),
        'user_id repeated':
            count_if(user_id IN (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1))
    }) AS checks
    FROM users
    UNION ALL
    SELECT 'payments', count(*), map_entries(MAP {
        'user_payment_id missing': count_if(user_payment_id IS NULL),
        'user_id missing': count_if(user_id IS NULL),
        'payment_date missing': count_if(payment_date IS NULL),
        'is_trial missing': count_if(is_trial IS NULL),
        'partner_id missing': count_if(partner_id IS NULL),
        'recorded_at missing': count_if(recorded_at IS NULL),
        'user_payment_id repeated': count_if(
            user_payment_id IN (SELECT user_payment_id FROM payments GROUP BY 1 HAVING count(*) > 1)
        ),
        'user_id unknown':
            count(user_id) FILTER ((user_id IN (SELECT user_id FROM users)) IS NOT TRUE),
        'partner_id unknown': count(partner_id) FILTER (
            (partner_id IN (SELECT partner_id FROM commissions)) IS NOT TRUE
        ),
        'is_trial range': count_if(is_trial <> 0 AND is_trial <> 1)
    })
    FROM payments
    UNION ALL
    SELECT 'commissions', count(*), map_entries(MAP {
        'partner_commission_id missing': count_if(partner_commission_id IS NULL),
        'partner_id missing': count_if(partner_id IS NULL),
        'commission missing': count_if(commission IS NULL OR isnan(commission)),
        'partner_id repeated': count_if(
            partner_id IN (SELECT partner_id FROM commissions GROUP BY 1 HAVING count(*) > 1)
        ),
        'commission range': count_if(commission < 0 OR isinf(commission))
    })
    FROM commissions
    UNION ALL
    SELECT 'activity', count(*), map_entries(MAP {
        'user_id missing': count_if(user_id IS NULL),
        'title_id missing': count_if(title_id IS NULL),
        'play_start missing': count_if(play_start IS NULL),
        'play_end missing': count_if(play_end IS NULL),
        'device missing': count_if(device IS NULL),
        'recorded_at missing': count_if(recorded_at IS NULL),
        'user_id unknown':
            count(user_id) FILTER ((user_id IN (SELECT user_id FROM users)) IS NOT TRUE),
        'title_id unknown':
            count(title_id) FILTER ((title_id IN (SELECT title_id FROM titles)) IS NOT TRUE),
        'play_end range': count_if(play_end < play_start)
    })
    FROM activity
    UNION ALL
    SELECT 'titles', count(*), map_entries(MAP {
        'title_id missing': count_if(title_id IS NULL),
        'duration missing': count_if(duration IS NULL OR isnan(duration)),
        'title_name missing': count_if(title_name IS NULL),
        'genre missing': count_if(genre IS NULL),
        'title_id repeated':
            count_if(title_id IN (SELECT title_id FROM titles GROUP BY 1 HAVING count(*) > 1)),
        'duration range': count_if(duration <= 0 OR isinf(duration))
    })
    FROM titles
)
SELECT table_name, split_part(entry.key, ' ', 1) AS column_name,
       split_part(entry.key, ' ', 2) AS rule, checked_rows,
       coalesce(entry.value, 0)::BIGINT AS failed_rows
FROM (SELECT *, unnest(checks) AS entry FROM failures)
