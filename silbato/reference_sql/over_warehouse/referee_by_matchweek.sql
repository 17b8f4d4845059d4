-- Referee totals per matchweek.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT o.referee_id, o.season_id, o.week, count(*) AS matches,
       CAST(sum(pm.yellow) AS BIGINT) AS total_yellow, CAST(sum(pm.second_yellow) AS BIGINT) AS total_second_yellow,
       CAST(sum(pm.straight_red) AS BIGINT) AS total_straight_red, CAST(sum(pm.penalties) AS BIGINT) AS total_penalties,
       CAST(sum(pm.fouls) AS BIGINT) AS total_fouls, CAST(sum(pm.overturned) AS BIGINT) AS total_overturned
FROM officiated o JOIN per_match pm USING (match_id) GROUP BY o.referee_id, o.season_id, o.week
