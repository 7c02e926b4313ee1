"""DuckDB SQL equivalents of the ``insights`` queries that can be expressed in SQL."""

from feedloom.queries.feedback_sql import from_export
from feedloom.queries.sql_parts import is_valid_email

_LETTERS = "abcdefghijklmnopqrstuvwxyz"

FOLLOWUP_INTERVIEWS = from_export(f"""
    WITH contacts AS (
        SELECT submission_id,
            translate(owner_email, '{_LETTERS.upper()}', '{_LETTERS}') AS owner_email,
            any_value(owner_name ORDER BY option_no, area) AS owner_name, company_name, score_1,
            string_agg(area, ',' ORDER BY option_no, area) AS areas,
            count(*)::INT AS area_count, count(criticality)::INT AS criticalities
        FROM area_texts JOIN scored USING (submission_id)
        WHERE {is_valid_email("owner_email")} GROUP BY ALL
    )
    SELECT *, (row_number() OVER (PARTITION BY submission_id
        ORDER BY criticalities DESC, area_count DESC, owner_email))::INT AS call_order
    FROM contacts
    """)

OPTION_SHARES = from_export("""
    SELECT sector, question, option_code, count(*) AS submissions,
        count(*) FILTER (is_selected) AS selected, selected / submissions AS share,
        sum(selected) OVER everyone / sum(submissions) OVER everyone AS overall_share,
        share / nullif(overall_share, 0) AS lift
    FROM marks JOIN fields USING (submission_id) GROUP BY sector, question, option_code
    WINDOW everyone AS (PARTITION BY question, option_code)
    """)

CHALLENGE_BLOCKER_MATRIX = from_export("""
    WITH grid AS (
        SELECT option_code AS challenge,
            unnest((SELECT list(option_code) FROM survey_options WHERE question = 'blockers'))
                AS blocker
        FROM survey_options WHERE question = 'challenges'
    )
    SELECT challenge, blocker, count(s.submission_id) AS with_challenge,
        count(*) FILTER (list_contains(string_split(blockers, ','), blocker)) AS with_both,
        count(l.submission_id) AS linked, linked / nullif(with_challenge, 0) AS link_share,
        avg(score_1) FILTER (l.submission_id IS NOT NULL AND score_1 BETWEEN 0 AND 60)
            AS mean_score_1
    FROM grid LEFT JOIN scored s ON list_contains(string_split(challenges, ','), challenge)
    LEFT JOIN links l USING (submission_id, challenge, blocker) GROUP BY challenge, blocker
    """)

SCORE_BAND_CUBE = from_export("""
    SELECT grouping(sector, tension_title, maturity_title)::INT AS rolled_up,
        sector, tension_title, maturity_title, count(*) AS submissions,
        avg(score_1) AS mean_score_1, avg(score_2) AS mean_score_2
    FROM assessed WHERE tension_title IS NOT NULL AND maturity_title IS NOT NULL
    GROUP BY CUBE (sector, tension_title, maturity_title) HAVING count(*) > 0
    """)

PEER_SCORE_RANKS = from_export("""
    SELECT submission_id, sector, employees, score_1, score_2, count(*) OVER alike AS peers,
        (rank() OVER by_tension - 1 + count(*) OVER by_tension) / 2 / peers AS tension_percentile,
        (rank() OVER by_maturity - 1 + count(*) OVER by_maturity) / 2 / peers
            AS maturity_percentile
    FROM scored WHERE score_1 BETWEEN 0 AND 60 AND score_2 BETWEEN 0 AND 12
    WINDOW alike AS (PARTITION BY sector, employees),
        by_tension AS (PARTITION BY sector, employees ORDER BY score_1),
        by_maturity AS (PARTITION BY sector, employees ORDER BY score_2)
    """)


def _blocker_difference(left: str, right: str) -> str:
    return f"""coalesce(array_to_string([code FOR code IN string_split({left}.blockers, ',')
        IF NOT list_contains(string_split({right}.blockers, ','), code)], ','), '')"""


RESPONDENT_SCORE_CHANGES = from_export(f"""
    WITH turns AS (
        SELECT *, row_number() OVER (
            PARTITION BY respondent_id ORDER BY submitted_at, submission_id) AS turn
        FROM scored WHERE submitted_at IS NOT NULL
    )
    SELECT new.submission_id, new.respondent_id, old.submission_id AS previous_submission_id,
        (epoch(new.submitted_at) - epoch(old.submitted_at))::BIGINT AS seconds_between,
        new.score_1 - old.score_1 AS score_1_change, new.score_2 - old.score_2 AS score_2_change,
        {_blocker_difference("new", "old")} AS new_blockers,
        {_blocker_difference("old", "new")} AS cleared_blockers
    FROM turns new JOIN turns old
        ON old.respondent_id = new.respondent_id AND old.turn = new.turn - 1
    """)

FREQUENT_ANSWER_SETS = from_export("""
    WITH RECURSIVE items AS (
        SELECT submission_id, question || ':' || option_code AS item,
            count(*) OVER (PARTITION BY option_key) / (SELECT count(*) FROM fields) AS alone
        FROM chosen WHERE question IN ('challenges', 'blockers', 'areas')
    ), subsets AS (
        SELECT submission_id, [item] AS members, alone AS if_independent FROM items
        UNION ALL
        SELECT submission_id, list_append(members, item), if_independent * alone
        FROM subsets JOIN items USING (submission_id) WHERE len(members) < 4 AND item > members[-1]
    )
    SELECT array_to_string(members, ',') AS answer_set, len(members)::INT AS set_size,
        count(*) AS submissions, count(*) / (SELECT count(*) FROM fields) AS support,
        count(*) / (SELECT count(*) FROM fields) / min(if_independent) AS lift
    FROM subsets WHERE len(members) > 1 GROUP BY members
    HAVING count(*) * 10 >= (SELECT count(*) FROM fields)
    """)
