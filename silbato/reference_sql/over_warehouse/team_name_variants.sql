-- Every full name each source team id has carried.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT source_id, name, min(d) AS first_seen, max(d) AS last_seen, count(*) AS n_matches FROM (
  SELECT home_source_id AS source_id, home_name AS name, CAST(kickoff AT TIME ZONE 'UTC' AS DATE) AS d FROM header
  UNION ALL SELECT away_source_id, away_name, CAST(kickoff AT TIME ZONE 'UTC' AS DATE) FROM header)
WHERE source_id IS NOT NULL AND name IS NOT NULL GROUP BY source_id, name
