-- Cards shown in added time per referee, season and type.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT m.referee_id, m.season_id, c.card_type, count(*) AS n_cards, count(*) FILTER (WHERE c.in_added_time) AS n_added_time
FROM cards c JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL AND m.season_id IS NOT NULL
GROUP BY m.referee_id, m.season_id, c.card_type
