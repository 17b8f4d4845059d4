-- Cautions and dismissals per referee and season.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT referee_id, season_id, matches, total_yellow + total_second_yellow AS cautions, total_second_yellow + total_straight_red AS dismissals, ((200 * (total_yellow + total_second_yellow) + matches) // (2 * matches)) / 100.0 AS rate_cautions, ((200 * (total_second_yellow + total_straight_red) + matches) // (2 * matches)) / 100.0 AS rate_dismissals FROM totals
