-- Cards, penalties and reviews of refereed matches in one shape.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT m.referee_id, m.season_id, c.match_id, c.card_type AS event_type, c.minute, c.team_id
FROM cards c JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
UNION ALL
SELECT m.referee_id, m.season_id, p.match_id, 'penalti', p.minute, p.for_team_id
FROM penalties p JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
UNION ALL
SELECT v.referee_id, m.season_id, v.match_id, 'var_' || v.outcome, v.minute, CAST(NULL AS VARCHAR)
FROM reviews v JOIN matches m USING (match_id) WHERE v.referee_id IS NOT NULL
