-- Referees ordered by yellow-card rate within each season.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT season_label, CAST(row_number() OVER (PARTITION BY season_label ORDER BY rate_yellow DESC, name ASC, referee_id ASC) AS INTEGER) AS position,
       referee_id, name, matches, total_yellow AS total, rate_yellow AS rate, median_rate_yellow AS league_median FROM ranking
