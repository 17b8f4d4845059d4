-- Profile page of one referee.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT season_label, matches, total_yellow, total_second_yellow, total_straight_red, total_penalties, total_fouls, total_overturned, rate_yellow, rate_second_yellow, rate_straight_red, rate_penalties, rate_fouls, rate_overturned, mean_added_time FROM ranking WHERE name = 'Yaiza Lasaberri Ugalllano'
