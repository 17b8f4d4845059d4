-- Cards per season, type and fifteen-minute band.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT m.season_id, c.card_type,
       CASE WHEN c.minute >= 1 THEN least(6, 1 + (c.minute - 1) // 15) END AS band, count(*) AS n_cards
FROM cards c JOIN matches m USING (match_id) GROUP BY ALL
