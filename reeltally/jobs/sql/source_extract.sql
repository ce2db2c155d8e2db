WITH cells AS (
    SELECT 'users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (user_id, created_at))
    UNION ALL
    SELECT 'payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        user_payment_id, user_id, payment_date, is_trial, partner_id, recorded_at
    ))
    UNION ALL
    SELECT 'commissions', *
    FROM (
        SELECT partner_commission_id::VARCHAR AS partner_commission_id,
               partner_id::VARCHAR AS partner_id,
               if(isnan(commission), NULL, if(commission = 0, 0, commission))::VARCHAR AS commission
        FROM commissions
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (partner_commission_id, partner_id, commission))
    UNION ALL
    SELECT 'activity', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM activity WHERE play_start > TIMESTAMP '$playback_cutoff')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        user_id, title_id, play_start, play_end, device, recorded_at
    ))
    UNION ALL
    SELECT 'titles', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ($watched_titles))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (title_id, duration))
), extracts (table_name, column_names) AS (
    VALUES
        ('users', ['user_id', 'created_at']),
        ('payments', ['user_payment_id', 'user_id', 'payment_date', 'is_trial', 'partner_id',
                      'recorded_at']),
        ('commissions', ['partner_commission_id', 'partner_id', 'commission']),
        ('activity', ['user_id', 'title_id', 'play_start', 'play_end', 'device', 'recorded_at']),
        ('titles', ['title_id', 'duration'])
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM (SELECT table_name, unnest(column_names) AS column_name FROM extracts)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
