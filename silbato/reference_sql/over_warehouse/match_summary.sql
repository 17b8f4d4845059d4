-- Per-match summary.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT m.match_id, m.season_id, m.slug, m.week, m.match_date, m.referee_id,
       (SELECT count(*) FROM cards c WHERE c.match_id = m.match_id) AS n_cards,
       (SELECT count(*) FROM penalties p WHERE p.match_id = m.match_id) AS n_penalties,
       CAST((SELECT sum(n_fouls) FROM fouls f WHERE f.match_id = m.match_id) AS BIGINT) AS n_fouls,
       a.first_half, a.second_half,
       (SELECT count(*) FROM reviews v WHERE v.match_id = m.match_id) AS n_reviews
FROM matches m LEFT JOIN added a USING (match_id)
