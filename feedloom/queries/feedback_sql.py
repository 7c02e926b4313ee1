"""DuckDB SQL equivalents of the ``feedback`` queries.

The export and the webhooks are each normalized into four CTEs (``fields``, ``chosen``, ``links``
and ``area_texts``), so both sources share the same score, prompt and email queries.
"""

from collections.abc import Mapping

from feedloom.queries.sql_parts import (
    WHITE_SPACE,
    json_text,
    trim_to_null,
    with_ctes,
    is_valid_email,
)

QUESTIONS = ["challenges", "blockers", "areas", "decision_basis", "analytics_ai_risks"]

_RESPONDENT_COLUMNS = [
    "respondent_id",
    "submitted_at",
    "company_name",
    "respondent_email",
]
_SINGLE_SELECT_COLUMNS = [
    "info_access_answer",
    "tacit_expertise_answer",
    "analytics_ai_strategy_orientation",
]
_NOTE_COLUMNS = [
    "strategic_challenges_notes",
    "blockers_notes",
    "recurring_decision_questions",
]
_PROFILE_COLUMNS = [
    "company_location",
    "employees",
    "revenue",
    "sector",
    "market",
    "production_strategy",
]
_SCORE_COLUMNS = """strat_objective block_severity strat_tension functional_load score_1
    info_access decision_make know_transfer score_2""".split()
_CALCULATED_COLUMNS = [*_SCORE_COLUMNS, "feedback_title", "feedback_desc"]


def _cast_column(name: str) -> str:
    trimmed = trim_to_null(name)
    if name in _SCORE_COLUMNS:
        return rf"""CASE WHEN regexp_full_match({trimmed}, '-?\d{{1,6}}(\.0)?')
            THEN {trimmed}::DOUBLE::INT END AS {name}"""
    if name == "submitted_at":
        return rf"""CASE WHEN regexp_full_match({trimmed}, '\d{{4}}(-\d\d){{2}}.\d\d(:\d\d){{2}}Z?')
            THEN try_strptime({trimmed}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ'])
                AT TIME ZONE 'UTC' END AS {name}"""
    return f"{trimmed} AS {name}"


def _fields(join_key: str, leading_columns: str) -> str:
    """Build a SELECT of typed columns from the ``raw`` and ``chosen`` CTEs on ``join_key``."""
    option_codes = (
        f"""(SELECT coalesce(string_agg(option_code, ',' ORDER BY option_no, option_code), '')
            FROM chosen c WHERE c.{join_key} = raw.{join_key} AND question = '{question}') AS {question}"""
        for question in QUESTIONS
    )
    trailing_columns = (
        _SINGLE_SELECT_COLUMNS + _NOTE_COLUMNS + _PROFILE_COLUMNS + _CALCULATED_COLUMNS
    )
    columns = [
        leading_columns,
        *map(_cast_column, _RESPONDENT_COLUMNS),
        *option_codes,
        *map(_cast_column, trailing_columns),
    ]
    return f"SELECT {', '.join(columns)} FROM raw"


def _contains_label(answer_column: str) -> str:
    label_pattern = "'(^|, )' || regexp_escape(option_label) || '(, |$)'"
    return f"(regexp_matches({answer_column}, {label_pattern}) IS TRUE)"


EXPORT_RELATIONS = {
    "raw": "SELECT DISTINCT * FROM survey_export",
    "cells": f"""
        SELECT submission_id, name, {trim_to_null("value")} AS text
        FROM raw UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE submission_id)))
    """,
    "marks": f"""
        SELECT s.submission_id, o.*,
            CASE lower(box.text) WHEN 'true' THEN true WHEN 'false' THEN false END AS checkbox,
            {_contains_label("combined.text")} AS listed, coalesce(checkbox, listed) AS is_selected
        FROM (SELECT submission_id, unnest({QUESTIONS}) AS question FROM raw) s
        JOIN survey_options o USING (question)
        LEFT JOIN cells box ON box.submission_id = s.submission_id AND box.name = option_key
        LEFT JOIN cells combined
            ON combined.submission_id = s.submission_id AND combined.name = question
    """,
    "chosen": "FROM marks WHERE is_selected",
    "fields": _fields("submission_id", "submission_id"),
    "links": f"""
        SELECT submission_id, challenge, option_code AS blocker
        FROM (SELECT submission_id, option_code AS challenge FROM chosen
              WHERE question = 'challenges')
        JOIN cells USING (submission_id)
        JOIN survey_options ON question = 'blockers' AND {_contains_label("text")}
        WHERE name = 'blockers_for_' || challenge
    """,
    "area_texts": """
        SELECT submission_id, option_no, option_code AS area, option_label AS area_label,
            max(text) FILTER (name = option_code || '_criticality') AS criticality,
            max(text) FILTER (name = option_code || '_owner_name') AS owner_name,
            max(text) FILTER (name = option_code || '_owner_email') AS owner_email
        FROM chosen LEFT JOIN cells USING (submission_id) WHERE question = 'areas' GROUP BY ALL
    """,
}

_JSON_PATHS = (
    {name: name for name in _RESPONDENT_COLUMNS}
    | {name: f"answers.{name}" for name in _SINGLE_SELECT_COLUMNS + _NOTE_COLUMNS}
    | {name: f"profile.{name}" for name in _PROFILE_COLUMNS}
    | {name: f"calculated.{name.capitalize()}" for name in _CALCULATED_COLUMNS}
)
_PAYLOAD_TEXTS = (
    f"""{json_text(f"(doc -> '$.{path}')")} AS {name}"""
    for name, path in _JSON_PATHS.items()
)

WEBHOOK_CALLS = f"""
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc,
        CASE WHEN json_type(doc, '$.submission_id') = 'VARCHAR'
              AND {trim_to_null("(doc ->> '$.submission_id')")} IS NOT NULL
             THEN doc ->> '$.submission_id' END AS submission_id
    FROM survey_webhooks
"""

READABLE_CALLS = f"""
    SELECT *, {", ".join(_PAYLOAD_TEXTS)} FROM ({WEBHOOK_CALLS}) WHERE submission_id IS NOT NULL
"""

FIRST_CALLS = f"""
    FROM ({READABLE_CALLS})
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at, receipt_id) = 1
"""


def webhook_relations(calls_sql: str) -> dict[str, str]:
    """Build the equivalent of ``EXPORT_RELATIONS`` from a query of readable webhook calls."""
    option_code_expr = (
        "(CASE question WHEN 'areas' THEN entry -> '$.area' ELSE entry END)"
    )
    return {
        "raw": calls_sql,
        "entries": f"""
            SELECT *, {json_text(option_code_expr)} AS option_code
            FROM (
                SELECT receipt_id, submission_id, question, unnest(answer) AS entry,
                    generate_subscripts(answer, 1) AS place
                FROM ({" UNION ALL ".join(_answer_lists())})
            )
        """,
        "chosen": """
            FROM entries JOIN survey_options USING (question, option_code)
            QUALIFY place = min(place) OVER (PARTITION BY receipt_id, option_key)
        """,
        "fields": _fields("receipt_id", "receipt_id, received_at, submission_id"),
        "links": """
            SELECT c.submission_id, c.option_code AS challenge, b.option_code AS blocker
            FROM chosen c JOIN raw USING (receipt_id)
            JOIN survey_options b ON b.question = 'blockers' AND list_contains(
                ((doc -> '$.answers.challenge_blockers') -> c.option_code) ->> '$[*]',
                b.option_code)
            WHERE c.question = 'challenges'
        """,
        "area_texts": f"""
            SELECT submission_id, option_no, option_code AS area, option_label AS area_label,
                {trim_to_null(json_text("(entry -> '$.criticality')"))} AS criticality
            FROM chosen WHERE question = 'areas'
        """,
    }


def _answer_lists() -> list[str]:
    return [
        f"SELECT *, '{q}' AS question, json_extract(doc, '$.answers.{q}[*]') AS answer FROM raw"
        for q in QUESTIONS
    ]


def _aggregate_selected(agg_expr: str, question: str) -> str:
    return f"""(SELECT {agg_expr} FROM chosen c
        WHERE c.submission_id = f.submission_id AND question = '{question}')"""


def _label_points(question: str) -> str:
    return f"""(SELECT first(points ORDER BY option_no, option_code) FROM survey_options
        WHERE question = '{question}' AND option_label = {question})"""


def _lookup_band(text_column: str, dimension: str, score_column: str) -> str:
    return f"""(SELECT arg_min({text_column}, band_id) FROM feedback_bands
        WHERE dimension = '{dimension}' AND {score_column} BETWEEN lo AND hi)"""


def _lookup_template(name: str) -> str:
    return (
        f"(SELECT template_text FROM message_templates WHERE template_name = '{name}')"
    )


def _render_template(template: str, values: Mapping[str, str]) -> str:
    """Build SQL that tokenizes a template at opening braces and substitutes known placeholders."""
    when_clauses = " ".join(
        f"WHEN '{{{{{name}}}}}' THEN coalesce({value}::VARCHAR, '')"
        for name, value in values.items()
    )
    return rf"""array_to_string(list_transform(
        regexp_extract_all({template}, '\{{\{{\w+\}}\}}|\{{|[^{{]+'),
        lambda piece: CASE piece {when_clauses} ELSE piece END), '')"""


def _escape_html(value: str) -> str:
    return f"""replace(replace(replace(replace(replace({value}::VARCHAR,
        '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')"""


_PROMPT_VALUES = {
    name: name
    for name in (
        "company_name",
        "core_feedback_strategic_tension",
        "core_feedback_epistemic_maturity",
        *_NOTE_COLUMNS,
        "analytics_ai_strategy_orientation",
        "area_criticalities",
        "company_profile",
    )
} | {"analytics_ai_risks": "risk_labels"}
_EMAIL_VALUES = (
    "company_name reflection score_1 score_2 feedback_title feedback_desc".split()
)
_PROFILE_PARTS = ", ".join(f"'{name}: ' || {name}" for name in _PROFILE_COLUMNS)

USABLE_REPLIES = f"""
    SELECT *, {trim_to_null("reply_text")} AS reflection
    FROM model_replies WHERE http_status = 200 AND reflection IS NOT NULL
"""

ANSWER_RELATIONS = {
    "components": f"""
        SELECT * REPLACE (
            coalesce(strat_objective, {_aggregate_selected("count(*)", "challenges")})::INT
                AS strat_objective,
            coalesce(block_severity, 2 * {_aggregate_selected("count(*)", "blockers")})::INT
                AS block_severity,
            coalesce(strat_tension, (SELECT sum(linked) FROM (
                SELECT least(count(*), 3) AS linked FROM links l
                WHERE l.submission_id = f.submission_id GROUP BY challenge)), 0)::INT
                AS strat_tension,
            coalesce(functional_load, {_aggregate_selected("count(*)", "areas")})::INT AS functional_load,
            coalesce(info_access, {_label_points("info_access_answer")}, 0) AS info_access,
            coalesce(decision_make, {_aggregate_selected("sum(points)", "decision_basis")}, 0)::INT
                AS decision_make,
            coalesce(know_transfer, {_label_points("tacit_expertise_answer")}, 0) AS know_transfer
        ), score_1 IS NOT NULL AS score_1_supplied, score_2 IS NOT NULL AS score_2_supplied
        FROM fields f
    """,
    "scored": """
        SELECT * REPLACE (
            coalesce(score_1,
                least(60, strat_objective + block_severity + strat_tension + functional_load))
                AS score_1,
            coalesce(score_2, least(12, info_access + decision_make + know_transfer)) AS score_2)
        FROM components
    """,
    "assessed": f"""
        SELECT * REPLACE (
            coalesce(feedback_title, nullif(concat_ws(' / ', tension_title, maturity_title), ''))
                AS feedback_title,
            coalesce(feedback_desc, nullif(concat_ws(' ',
                core_feedback_strategic_tension, core_feedback_epistemic_maturity), ''))
                AS feedback_desc)
        FROM (
            SELECT *, {_lookup_band("title", "strategic_tension", "score_1")} AS tension_title,
                {_lookup_band("title", "epistemic_maturity", "score_2")} AS maturity_title,
                {_lookup_band("description", "strategic_tension", "score_1")}
                    AS core_feedback_strategic_tension,
                {_lookup_band("description", "epistemic_maturity", "score_2")}
                    AS core_feedback_epistemic_maturity
            FROM scored
        )
    """,
    "prompts": f"""
        SELECT submission_id, {_render_template("system_prompt", _PROMPT_VALUES)} AS system_message,
            {_render_template("user_prompt", _PROMPT_VALUES)} AS user_message
        FROM (
            SELECT *, {_lookup_template("system_prompt")} AS system_prompt,
                {_lookup_template("user_prompt")} AS user_prompt,
                concat_ws('; ', {_PROFILE_PARTS}) AS company_profile,
                (SELECT string_agg(option_label, '; ' ORDER BY option_no, option_code) FROM chosen c
                 WHERE c.submission_id = f.submission_id AND question = 'analytics_ai_risks')
                    AS risk_labels,
                (SELECT string_agg(area_label || ': ' || criticality, chr(10)
                    ORDER BY option_no, area)
                 FROM area_texts a WHERE a.submission_id = f.submission_id) AS area_criticalities
            FROM assessed f
        )
    """,
    "reflections": f"""
        SELECT submission_id, first(reflection ORDER BY replied_at, reply_id) AS reflection
        FROM ({USABLE_REPLIES}) GROUP BY submission_id
    """,
    "emails": rf"""
        SELECT submission_id, respondent_email AS recipient, {_lookup_template("control_bcc")} AS bcc,
            regexp_replace({_render_template("subject_line", {name: name for name in _EMAIL_VALUES})},
                '[\r\n]+', ' ', 'g') AS subject,
            {_render_template("html", {name: _escape_html(name) for name in _EMAIL_VALUES})} AS html_body
        FROM (
            SELECT *, {_lookup_template("email_subject")} AS subject_line,
                {_lookup_template("email_html")} AS html
            FROM assessed JOIN reflections USING (submission_id)
        ) WHERE {is_valid_email("respondent_email")}
    """,
}

FEEDBACK_RESULTS = f"""
    SELECT submission_id,
        CASE WHEN recipient IS NOT NULL THEN 'ready'
             WHEN {is_valid_email("respondent_email")} THEN 'no_reflection'
             ELSE 'no_recipient' END AS status,
        score_1, score_2, user_message, recipient, bcc, subject, html_body
    FROM assessed JOIN prompts USING (submission_id) LEFT JOIN emails USING (submission_id)
"""


def from_export(query: str) -> str:
    """Prepend the ``EXPORT_RELATIONS`` and ``ANSWER_RELATIONS`` CTEs to ``query``."""
    return with_ctes(query, **EXPORT_RELATIONS, **ANSWER_RELATIONS)


EXPORT_SUBMISSIONS = from_export("FROM fields")

WEBHOOK_FIELDS = with_ctes("FROM fields", **webhook_relations(READABLE_CALLS))

UNREADABLE_WEBHOOKS = f"""
    SELECT receipt_id, received_at,
        CASE WHEN doc IS NULL THEN 'invalid_json' ELSE 'no_submission_id' END AS problem, payload
    FROM ({WEBHOOK_CALLS}) WHERE submission_id IS NULL
"""

SELECTIONS = from_export("""
    SELECT submission_id, question, option_code, option_label,
        CASE WHEN checkbox THEN 'checkbox' ELSE 'combined' END AS decided_by
    FROM chosen
    """)

ENCODED_ANSWERS = from_export("""
    SELECT submission_id, question,
        string_agg(is_selected::INT, '' ORDER BY option_no, option_code) AS flags,
        sum(is_selected::INT)::INT AS selected_count,
        string_agg(option_label, ', ' ORDER BY option_no, option_code) FILTER (is_selected)
            AS combined_answer,
        bool_or(checkbox <> listed) IS TRUE AS disagrees
    FROM marks GROUP BY ALL
    """)

CHALLENGE_BLOCKER_PAIRS = from_export("""
    SELECT links.*, list_contains(string_split(blockers, ','), blocker) AS blocker_selected
    FROM links JOIN fields USING (submission_id)
    """)

AREA_CRITICALITIES = from_export("SELECT * EXCLUDE option_no FROM area_texts")

TENSION_SCORES = from_export("""
    SELECT submission_id, strat_objective, block_severity, strat_tension, functional_load, score_1,
        score_1_supplied AS score_supplied
    FROM scored
    """)

MATURITY_SCORES = from_export("""
    SELECT submission_id, info_access, decision_make, know_transfer, score_2,
        score_2_supplied AS score_supplied
    FROM scored
    """)

ASSIGNED_FEEDBACK = from_export("""
    SELECT submission_id, score_1, score_2, tension_title, maturity_title,
        core_feedback_strategic_tension, core_feedback_epistemic_maturity,
        feedback_title, feedback_desc
    FROM assessed
    """)

COMPANY_PROFILES = from_export(f"""
    SELECT submission_id, nullif(concat_ws('; ', {_PROFILE_PARTS}), '') AS company_profile,
        list_count([{_PROFILE_PARTS}])::INT AS fields_given
    FROM fields
    """)

PROMPTS = from_export("FROM prompts")

DRY_RUN_REFLECTIONS = from_export("""
    SELECT submission_id,
        CASE WHEN length(user_message) <= 4000
             THEN sha256(concat(system_message, chr(10), user_message)) END AS reflection,
        CASE WHEN reflection IS NULL THEN 'prompt rejected' END AS error,
        0.7::DOUBLE AS temperature, 1::DOUBLE AS top_p, 'text' AS response_format,
        'medium' AS reasoning_effort
    FROM prompts
    """)

REFLECTION_CHECKS = with_ctes(
    rf"""
    WITH cut AS (
        SELECT *, lower(reflection) AS text, regexp_extract_all(text, '\p{{L}}+') AS words,
            regexp_extract_all(text, '([^\n]*[^{WHITE_SPACE}][^\n]*(\n|$))+') AS parts
        FROM replies
    ), checked AS (
        SELECT reply_id, submission_id, len(parts)::INT AS paragraphs,
            len([w FOR w IN words IF w IN ('il', 'la', 'di', 'che', 'e', 'per', 'un', 'non')])
            > len([w FOR w IN words IF w IN ('the', 'of', 'and', 'to', 'is', 'it', 'for', 'that')])
                AS is_italian,
            (words[1] IN ('gentile', 'egregio', 'buongiorno', 'salve', 'dear', 'hello')) IS TRUE
                AS has_greeting,
            regexp_matches(parts[-1], 'cordiali saluti|distinti saluti|best regards')
                AS has_closing,
            EXISTS (FROM feedback_bands
                WHERE description <> '' AND contains(text, lower(description))) AS repeats_feedback
        FROM cut
    )
    SELECT *, paragraphs IN (2, 3) AND is_italian
        AND NOT (has_greeting OR has_closing OR repeats_feedback) AS passes
    FROM checked
    """,
    replies=USABLE_REPLIES,
)

EMAILS = from_export("FROM emails")

BATCH_FEEDBACK = from_export(FEEDBACK_RESULTS)

_LISTED_ONLY = (
    f"""CASE WHEN {q} IN (SELECT option_label FROM survey_options WHERE question = '{q}')
        THEN {q} END AS {q}"""
    for q in (*_SINGLE_SELECT_COLUMNS, "production_strategy")
)

REDACTED_SUBMISSIONS = from_export(f"""
    SELECT *
        EXCLUDE (submission_id, respondent_id, company_name, respondent_email, {", ".join(_NOTE_COLUMNS)})
        REPLACE ({", ".join(_LISTED_ONLY)})
    FROM fields
    """)

SUBMISSION_PROBLEMS = from_export(f"""
    SELECT submission_id, problem, raw_value
    FROM fields f JOIN raw r USING (submission_id), LATERAL (VALUES
        ('bad_email', r.respondent_email, NOT {is_valid_email("f.respondent_email")}),
        ('no_company', r.company_name, f.company_name IS NULL),
        ('bad_time', r.submitted_at, f.submitted_at IS NULL),
        ('no_challenge', r.challenges, f.challenges = ''),
        ('score_1_missing', r.score_1, f.score_1 IS NULL),
        ('score_2_missing', r.score_2, f.score_2 IS NULL),
        ('score_1_range', r.score_1, f.score_1 NOT BETWEEN 0 AND 60),
        ('score_2_range', r.score_2, f.score_2 NOT BETWEEN 0 AND 12)
    ) findings(problem, raw_value, applies)
    WHERE applies
    """)

MISSED_FEEDBACK = with_ctes(
    f"""
    WITH ids AS (
        SELECT submission_id AS id FROM survey_export
        UNION SELECT submission_id FROM calls UNION SELECT submission_id FROM model_replies
    ), counted AS (
        SELECT id AS submission_id, id IN (SELECT submission_id FROM survey_export) AS in_export,
            (SELECT count(*) FROM calls c WHERE c.submission_id = id) AS receipts,
            (SELECT count(*) FROM model_replies r WHERE r.submission_id = id) AS model_calls,
            (SELECT count(*) FROM usable u WHERE u.submission_id = id) AS usable_replies
        FROM ids
    )
    SELECT counted.*,
        CASE WHEN receipts = 0 THEN 'no_webhook'
             WHEN NOT {is_valid_email(trim_to_null("respondent_email"))} THEN 'no_recipient'
             WHEN model_calls = 0 THEN 'never_prompted'
             WHEN usable_replies = 0 THEN 'model_failed' ELSE 'ready' END AS stage
    FROM counted LEFT JOIN firsts USING (submission_id)
    """,
    calls=READABLE_CALLS,
    firsts=FIRST_CALLS,
    usable=USABLE_REPLIES,
)
