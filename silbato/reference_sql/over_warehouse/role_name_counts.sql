-- Distinct people per official role and season.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT r.season_code, r.role_id, count(*) AS n_entries, count(DISTINCT r.name) AS n_names, count(DISTINCT r.natural_key) AS n_matches
FROM header h JOIN roles r USING (natural_key) GROUP BY ALL
