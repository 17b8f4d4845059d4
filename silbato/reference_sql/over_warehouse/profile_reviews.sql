-- One referee's video reviews by subject and season.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT s.label AS season_label, rb.subject, rb.overturned, rb.upheld FROM review_breakdown rb LEFT JOIN seasons s USING (season_id) WHERE rb.referee_id = md5('Yaiza Lasaberri Ugalllano')
