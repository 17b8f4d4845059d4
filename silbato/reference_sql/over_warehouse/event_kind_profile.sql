-- Event feed profile per season and kind.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT h.season_code, e.kind_id, e.kind_name, e.kind_collection, count(*) AS n_events,
       count(*) FILTER (WHERE e.source_minute IS NULL AND e.minute IS NOT NULL) AS n_minute_recovered,
       count(*) FILTER (WHERE e.minute IS NULL) AS n_null_minute,
       count(*) FILTER (WHERE e.team_source_id IS NULL) AS n_null_team,
       count(*) FILTER (WHERE e.player_name IS NULL) AS n_null_player
FROM events e JOIN header h USING (natural_key) GROUP BY ALL
