-- Per-match rates.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT referee_id, season_id, ((200 * total_yellow + matches) // (2 * matches)) / 100.0 AS rate_yellow, ((200 * total_second_yellow + matches) // (2 * matches)) / 100.0 AS rate_second_yellow, ((200 * total_straight_red + matches) // (2 * matches)) / 100.0 AS rate_straight_red, ((200 * total_penalties + matches) // (2 * matches)) / 100.0 AS rate_penalties, ((200 * total_fouls + matches) // (2 * matches)) / 100.0 AS rate_fouls, ((200 * total_overturned + matches) // (2 * matches)) / 100.0 AS rate_overturned FROM totals
