-- Main and video referee pairings per season.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT o.referee_id, md5(mo.video_referee) AS video_referee_id, o.season_id, count(*) AS n_matches,
       CAST(sum(pm.overturned) AS BIGINT) AS n_overturned
FROM officiated o JOIN match_officials mo ON mo.natural_key = o.slug JOIN per_match pm USING (match_id)
WHERE mo.video_referee IS NOT NULL GROUP BY ALL
