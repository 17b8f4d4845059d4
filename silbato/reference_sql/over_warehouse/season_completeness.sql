-- Completeness per season.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT h.season_code, count(*) AS n_matches, count(*) FILTER (WHERE h.status = 'FullTime') AS n_played,
       count(*) FILTER (WHERE o.main_referee IS NOT NULL) AS n_with_referee,
       count(*) FILTER (WHERE h.natural_key IN (SELECT natural_key FROM comments WHERE kind_id = 31)) AS n_with_added_time,
       count(*) FILTER (WHERE h.natural_key IN (SELECT natural_key FROM events)) AS n_with_events,
       count(DISTINCT h.week) AS n_distinct_weeks
FROM header h LEFT JOIN officials o USING (natural_key) GROUP BY h.season_code
