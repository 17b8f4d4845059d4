-- Penalties with an impossible side.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT * FROM (
  SELECT p.penalty_id, p.match_id, p.for_team_id, p.against_team_id,
         CASE WHEN p.for_team_id = p.against_team_id THEN 'same_team'
              WHEN p.for_team_id IS DISTINCT FROM m.home_team_id AND p.for_team_id IS DISTINCT FROM m.away_team_id THEN 'not_playing' END AS reason
  FROM penalties p JOIN matches m USING (match_id)) WHERE reason IS NOT NULL
