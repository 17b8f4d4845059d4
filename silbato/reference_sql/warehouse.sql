-- The tables that the queries in over_warehouse build on.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source, natural_key
            ORDER BY fetched_at DESC, raw_html DESC NULLS LAST, payload_json DESC NULLS LAST, error DESC NULLS LAST,
                     source_url DESC NULLS LAST, http_status DESC NULLS LAST, extraction_method DESC NULLS LAST) AS rn
        FROM raw_matches) WHERE rn = 1
),
pages AS (
    SELECT source, natural_key, fetched_at, payload_json::JSON -> '$.next_data.props.pageProps' AS p
    FROM cur WHERE payload_json IS NOT NULL
),
header AS (
    SELECT natural_key, fetched_at,
           TRY_CAST(p ->> '$.match.id' AS BIGINT) AS source_match_id,
           p ->> '$.match.slug' AS slug,
           TRY_CAST(p ->> '$.match.date' AS TIMESTAMPTZ) AS kickoff,
           p ->> '$.match.status' AS status,
           TRY_CAST(p ->> '$.match.gameweek.week' AS INTEGER) AS week,
           p ->> '$.match.season.opta_id' AS season_code,
           TRY_CAST(p ->> '$.match.home_team.id' AS BIGINT) AS home_source_id,
           p ->> '$.match.home_team.name' AS home_name,
           p ->> '$.match.home_team.nickname' AS home_nickname,
           p ->> '$.match.home_team.boundname' AS home_boundname,
           p ->> '$.match.home_team.shortname' AS home_shortname,
           TRY_CAST(p ->> '$.match.away_team.id' AS BIGINT) AS away_source_id,
           p ->> '$.match.away_team.name' AS away_name,
           p ->> '$.match.away_team.nickname' AS away_nickname,
           p ->> '$.match.away_team.boundname' AS away_boundname,
           p ->> '$.match.away_team.shortname' AS away_shortname
    FROM pages
),
roles AS (
    SELECT natural_key, p ->> '$.match.season.opta_id' AS season_code,
           r ->> '$.person.name' AS name, TRY_CAST(r ->> '$.role.id' AS INTEGER) AS role_id
    FROM pages, unnest(json_extract(p, '$.match.persons_role[*]')) AS t(r)
),
officials AS (
    SELECT natural_key,
           max(name) FILTER (WHERE role_id = 5) AS main_referee,
           max(name) FILTER (WHERE role_id = 9) AS video_referee
    FROM roles GROUP BY natural_key
),
match_officials AS (
    SELECT h.natural_key, o.main_referee, o.video_referee FROM header h LEFT JOIN officials o USING (natural_key)
),
events AS (
    SELECT natural_key,
           TRY_CAST(e ->> '$.id' AS BIGINT) AS event_id,
           TRY_CAST(e ->> '$.match_event_kind.id' AS INTEGER) AS kind_id,
           e ->> '$.match_event_kind.name' AS kind_name,
           e ->> '$.match_event_kind.collection' AS kind_collection,
           TRY_CAST(e ->> '$.lineup.team.id' AS BIGINT) AS team_source_id,
           e ->> '$.lineup.person.name' AS player_name,
           coalesce(TRY_CAST(e ->> '$.minute' AS INTEGER),
                    TRY_CAST(split_part(e ->> '$.clock', '+', 1) AS INTEGER)) AS minute,
           e ->> '$.clock' AS clock,
           e ->> '$.period' AS period,
           e ->> '$.decision' AS decision,
           (e ->> '$.clock') LIKE '%+%' AS in_added_time,
           TRY_CAST(e ->> '$.minute' AS INTEGER) AS source_minute
    FROM pages, unnest(json_extract(p, '$.events[*]')) AS t(e)
),
comments AS (
    SELECT natural_key, TRY_CAST(c ->> '$.match_comment_kind.id' AS INTEGER) AS kind_id, c ->> '$.content' AS content,
           TRY_CAST(c ->> '$.time' AS INTEGER) AS time, c ->> '$.period' AS period
    FROM pages, unnest(json_extract(p, '$.data.comments[*]')) AS t(c)
),
teams AS (
    SELECT md5(CAST(source_id AS VARCHAR)) AS team_id, source_id, max(name) AS name, max(nickname) AS nickname,
           max(boundname) AS boundname, max(shortname) AS shortname
    FROM (SELECT home_source_id AS source_id, home_name AS name, home_nickname AS nickname,
                 home_boundname AS boundname, home_shortname AS shortname FROM header
          UNION ALL
          SELECT away_source_id, away_name, away_nickname, away_boundname, away_shortname FROM header)
    WHERE source_id IS NOT NULL GROUP BY source_id
),
seasons AS (
    SELECT md5(season_code) AS season_id, season_code,
           season_code || '-' || lpad(CAST((TRY_CAST(season_code AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') AS label,
           min(CAST(kickoff AT TIME ZONE 'UTC' AS DATE)) AS start_date,
           max(CAST(kickoff AT TIME ZONE 'UTC' AS DATE)) AS end_date,
           count(DISTINCT week) AS n_weeks
    FROM header WHERE season_code IS NOT NULL GROUP BY season_code
),
referees AS (
    SELECT md5(name) AS referee_id, name FROM (
        SELECT main_referee AS name FROM officials UNION SELECT video_referee FROM officials) WHERE name IS NOT NULL
),
players AS (
    SELECT md5(player_name) AS player_id, player_name AS name FROM events WHERE player_name IS NOT NULL
    GROUP BY player_name
),
matches AS (
    SELECT md5(h.natural_key) AS match_id, s.season_id, h.week, CAST(h.kickoff AT TIME ZONE 'UTC' AS DATE) AS match_date,
           th.team_id AS home_team_id, ta.team_id AS away_team_id, r.referee_id, h.natural_key AS slug
    FROM header h
    LEFT JOIN officials o USING (natural_key)
    LEFT JOIN seasons s ON s.season_code = h.season_code
    LEFT JOIN teams th ON th.source_id = h.home_source_id
    LEFT JOIN teams ta ON ta.source_id = h.away_source_id
    LEFT JOIN referees r ON r.name = o.main_referee
),
cards AS (
    SELECT md5(CAST(e.event_id AS VARCHAR)) AS card_id, e.event_id, m.match_id, md5(e.player_name) AS player_id,
           t.team_id,
           CASE e.kind_id WHEN 10 THEN 'amarilla' WHEN 11 THEN 'segunda_amarilla' WHEN 12 THEN 'roja_directa' END
               AS card_type,
           e.minute, e.in_added_time
    FROM events e JOIN matches m ON m.slug = e.natural_key
    LEFT JOIN teams t ON t.source_id = e.team_source_id
    WHERE e.kind_id IN (10, 11, 12)
),
penalties AS (
    SELECT md5(CAST(e.event_id AS VARCHAR)) AS penalty_id, e.event_id, m.match_id, t.team_id AS for_team_id,
           CASE WHEN m.home_team_id = t.team_id THEN m.away_team_id ELSE m.home_team_id END AS against_team_id,
           e.minute, e.in_added_time
    FROM events e JOIN matches m ON m.slug = e.natural_key
    JOIN teams t ON t.source_id = e.team_source_id
    WHERE (e.kind_collection = 'goal' AND e.kind_id = 2)
       OR (e.kind_collection = 'missedPenalty' AND e.kind_id IN (4, 5, 6))
),
reviews AS (
    SELECT md5(CAST(e.event_id AS VARCHAR)) AS review_id, e.event_id, m.match_id, m.referee_id,
           md5(mo.video_referee) AS video_referee_id, e.minute,
           CASE WHEN e.kind_id IN (15, 16) THEN 'gol' WHEN e.kind_id IN (17, 18) THEN 'penalti'
                WHEN e.kind_id IN (19, 20, 21) THEN 'tarjeta' END AS subject,
           CASE e.decision WHEN 'confirmed' THEN 'confirma' WHEN 'cancelled' THEN 'modifica' END AS outcome
    FROM events e JOIN matches m ON m.slug = e.natural_key
    LEFT JOIN match_officials mo ON mo.natural_key = e.natural_key
    WHERE e.kind_collection = 'var'
),
mentions AS (
    SELECT m.match_id, m.home_team_id, m.away_team_id, th.name AS home_name, ta.name AS away_name,
           nullif(regexp_extract(c.content, '\(([^)]+)\)', 1), '') AS mention
    FROM comments c JOIN matches m ON m.slug = c.natural_key
    JOIN teams th ON th.team_id = m.home_team_id
    JOIN teams ta ON ta.team_id = m.away_team_id
    WHERE c.kind_id = 6
),
foul_mentions AS (
    SELECT match_id, mention,
           CASE WHEN home_name ILIKE '%' || mention || '%' ESCAPE '\' THEN home_team_id
                WHEN away_name ILIKE '%' || mention || '%' ESCAPE '\' THEN away_team_id END AS team_id,
           coalesce(home_name ILIKE '%' || mention || '%' ESCAPE '\'
                    AND away_name ILIKE '%' || mention || '%' ESCAPE '\', false) AS ambiguous
    FROM mentions
),
fouls AS (
    SELECT match_id, team_id, count(*) AS n_fouls FROM foul_mentions WHERE team_id IS NOT NULL GROUP BY match_id, team_id
),
added AS (
    SELECT m.match_id,
           max(TRY_CAST(nullif(regexp_extract(c.content, '(\d+)\s+minutos?', 1), '') AS INTEGER))
               FILTER (WHERE c.period = 'FirstHalf') AS first_half,
           max(TRY_CAST(nullif(regexp_extract(c.content, '(\d+)\s+minutos?', 1), '') AS INTEGER))
               FILTER (WHERE c.period = 'SecondHalf') AS second_half
    FROM comments c JOIN matches m ON m.slug = c.natural_key
    WHERE c.kind_id = 31 GROUP BY m.match_id
),
per_match AS (
    SELECT m.match_id,
           (SELECT count(*) FROM cards c WHERE c.match_id = m.match_id AND c.card_type = 'amarilla') AS yellow,
           (SELECT count(*) FROM cards c WHERE c.match_id = m.match_id AND c.card_type = 'segunda_amarilla') AS second_yellow,
           (SELECT count(*) FROM cards c WHERE c.match_id = m.match_id AND c.card_type = 'roja_directa') AS straight_red,
           (SELECT count(*) FROM penalties p WHERE p.match_id = m.match_id) AS penalties,
           (SELECT coalesce(sum(n_fouls), 0) FROM fouls f WHERE f.match_id = m.match_id) AS fouls,
           (SELECT count(*) FROM reviews v WHERE v.match_id = m.match_id AND v.outcome = 'modifica') AS overturned,
           (SELECT coalesce(a.first_half, 0) + coalesce(a.second_half, 0) FROM added a WHERE a.match_id = m.match_id) AS added_value
    FROM (SELECT DISTINCT match_id FROM matches) m
),
officiated AS (
    SELECT * FROM matches WHERE referee_id IS NOT NULL AND season_id IS NOT NULL
),
totals AS (
    SELECT o.referee_id, o.season_id, count(*) AS matches,
           CAST(sum(pm.yellow) AS BIGINT) AS total_yellow, CAST(sum(pm.second_yellow) AS BIGINT) AS total_second_yellow,
           CAST(sum(pm.straight_red) AS BIGINT) AS total_straight_red, CAST(sum(pm.penalties) AS BIGINT) AS total_penalties,
           CAST(sum(pm.fouls) AS BIGINT) AS total_fouls, CAST(sum(pm.overturned) AS BIGINT) AS total_overturned,
           avg(pm.added_value) AS mean_added_time
    FROM officiated o JOIN per_match pm USING (match_id) GROUP BY o.referee_id, o.season_id
),
ranked AS (
    SELECT season_id, metric, n, d, row_number() OVER (PARTITION BY season_id, metric ORDER BY n / d) AS rn,
           count(*) OVER (PARTITION BY season_id, metric) AS cnt
    FROM (SELECT season_id, total_yellow AS n, matches AS d, 'yellow' AS metric FROM totals
          UNION ALL SELECT season_id, total_fouls, matches, 'fouls' FROM totals)
),
mid AS (
    SELECT season_id, metric, arg_min(n, rn) AS n1, arg_min(d, rn) AS d1, arg_max(n, rn) AS n2, arg_max(d, rn) AS d2
    FROM ranked WHERE rn IN ((cnt + 1) // 2, cnt // 2 + 1) GROUP BY season_id, metric
),
medians AS (
    SELECT season_id,
           max(((200 * (n1 * d2 + n2 * d1) + 2 * d1 * d2) // (4 * d1 * d2)) / 100.0) FILTER (WHERE metric = 'yellow') AS median_rate_yellow,
           max(((200 * (n1 * d2 + n2 * d1) + 2 * d1 * d2) // (4 * d1 * d2)) / 100.0) FILTER (WHERE metric = 'fouls') AS median_rate_fouls
    FROM mid GROUP BY season_id
),
ranking AS (
    SELECT t.referee_id, t.season_id, r.name, s.label AS season_label, t.matches, t.mean_added_time,
           t.total_yellow, t.total_second_yellow, t.total_straight_red, t.total_penalties, t.total_fouls, t.total_overturned,
           ((200 * t.total_yellow + t.matches) // (2 * t.matches)) / 100.0 AS rate_yellow,
           ((200 * t.total_second_yellow + t.matches) // (2 * t.matches)) / 100.0 AS rate_second_yellow,
           ((200 * t.total_straight_red + t.matches) // (2 * t.matches)) / 100.0 AS rate_straight_red,
           ((200 * t.total_penalties + t.matches) // (2 * t.matches)) / 100.0 AS rate_penalties,
           ((200 * t.total_fouls + t.matches) // (2 * t.matches)) / 100.0 AS rate_fouls,
           ((200 * t.total_overturned + t.matches) // (2 * t.matches)) / 100.0 AS rate_overturned,
           md.median_rate_yellow, md.median_rate_fouls
    FROM totals t JOIN seasons s USING (season_id) JOIN referees r USING (referee_id) LEFT JOIN medians md USING (season_id)
),
team_parts AS (
    SELECT match_id, team_id, CAST(card_type = 'amarilla' AS INT) AS yellow, CAST(card_type = 'segunda_amarilla' AS INT) AS second_yellow,
           CAST(card_type = 'roja_directa' AS INT) AS straight_red, 0 AS penalties_for, 0 AS penalties_against, 0 AS fouls
    FROM cards WHERE team_id IS NOT NULL
    UNION ALL SELECT match_id, for_team_id, 0, 0, 0, 1, 0, 0 FROM penalties
    UNION ALL SELECT match_id, against_team_id, 0, 0, 0, 0, 1, 0 FROM penalties
    UNION ALL SELECT match_id, team_id, 0, 0, 0, 0, 0, n_fouls FROM fouls
),
breakdown AS (
    SELECT m.referee_id, m.season_id, tp.team_id,
           CAST(sum(yellow) AS BIGINT) AS yellow, CAST(sum(second_yellow) AS BIGINT) AS second_yellow,
           CAST(sum(straight_red) AS BIGINT) AS straight_red, CAST(sum(penalties_for) AS BIGINT) AS penalties_for,
           CAST(sum(penalties_against) AS BIGINT) AS penalties_against, CAST(sum(fouls) AS BIGINT) AS fouls
    FROM team_parts tp JOIN matches m USING (match_id) WHERE m.referee_id IS NOT NULL
    GROUP BY m.referee_id, m.season_id, tp.team_id
),
