-- Overturned card reviews with no card within two minutes.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT v.review_id, v.match_id, v.minute FROM reviews v
WHERE v.subject = 'tarjeta' AND v.outcome = 'modifica'
  AND NOT EXISTS (SELECT 1 FROM cards c WHERE c.match_id = v.match_id AND abs(c.minute - v.minute) <= 2)
