-- Reviews per video referee and season.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT v.video_referee_id, m.season_id, r.name, count(DISTINCT v.match_id) AS n_matches, count(*) AS n_reviews,
       count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned, count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
FROM reviews v JOIN matches m USING (match_id) LEFT JOIN referees r ON r.referee_id = v.video_referee_id
WHERE v.video_referee_id IS NOT NULL GROUP BY v.video_referee_id, m.season_id, r.name
