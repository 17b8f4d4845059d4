-- Each referee's career totals and rates.
review_breakdown AS (
    SELECT m.referee_id, m.season_id, v.subject, count(*) FILTER (WHERE v.outcome = 'modifica') AS overturned,
           count(*) FILTER (WHERE v.outcome = 'confirma') AS upheld
    FROM reviews v JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, v.subject
)
SELECT t.referee_id, r.name, count(*) AS n_seasons, CAST(sum(matches) AS BIGINT) AS matches, CAST(sum(total_yellow) AS BIGINT) AS total_yellow, CAST(sum(total_second_yellow) AS BIGINT) AS total_second_yellow, CAST(sum(total_straight_red) AS BIGINT) AS total_straight_red, CAST(sum(total_penalties) AS BIGINT) AS total_penalties, CAST(sum(total_fouls) AS BIGINT) AS total_fouls, CAST(sum(total_overturned) AS BIGINT) AS total_overturned, ((200 * sum(total_yellow) + sum(matches)) // (2 * sum(matches))) / 100.0 AS rate_yellow, ((200 * sum(total_second_yellow) + sum(matches)) // (2 * sum(matches))) / 100.0 AS rate_second_yellow, ((200 * sum(total_straight_red) + sum(matches)) // (2 * sum(matches))) / 100.0 AS rate_straight_red, ((200 * sum(total_penalties) + sum(matches)) // (2 * sum(matches))) / 100.0 AS rate_penalties, ((200 * sum(total_fouls) + sum(matches)) // (2 * sum(matches))) / 100.0 AS rate_fouls, ((200 * sum(total_overturned) + sum(matches)) // (2 * sum(matches))) / 100.0 AS rate_overturned FROM totals t LEFT JOIN referees r USING (referee_id) GROUP BY t.referee_id, r.name
