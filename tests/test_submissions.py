"""Tests for submission parsing, scoring and feedback. All answers and replies are synthetic."""

from feedloom.operators.survey import answers, messages, safeguards, scoring
from feedloom.operators.survey.reflection_checks import check_reflections, review_tone
from feedloom.operators.survey.reflections import get_earliest_reflections
from feedloom.sources.survey_export import read_option_selections
from feedloom.sources.webhooks import (
    extract_survey_fields,
    parse_payloads,
    select_unreadable_payloads,
)
from tests.builders import make_table_df
from tests.compare import rows_of
from tests.questionnaire import (
    FORM,
    SETTINGS,
    make_webhook,
    export,
    make_reply,
    submissions,
)


def collect_sorted(df, *column_names):
    return [
        tuple(row) for row in df.orderBy(df.columns[0]).select(*column_names).collect()
    ]


def test_multiselect_prefers_checkboxes_and_falls_back_to_full_label_match(spark):
    rows = (
        {"blockers": "Few people with training, Other"},
        {
            "blockers": " Habit, Few people\n",
            "blockers_cash": " True",
            "blockers_habit": "FALSE",
        },
        {"blockers": "Cash,Habit", "blockers_cash": "yes"},
    )
    selections_df = read_option_selections(export(spark, *rows), FORM).where(
        "question = 'blockers'"
    )
    assert collect_sorted(
        answers.encode_multiselect(selections_df),
        "flags",
        "combined_answer",
        "disagrees",
    ) == [
        ("0100", "Few people with training", False),
        ("1010", "Few people, Cash", True),
        ("0000", None, False),
    ]
    assert sorted(
        answers.get_selected_options(selections_df)
        .select("option_code", "decided_by")
        .collect()
    ) == [
        ("cash", "checkbox"),
        ("skills", "combined"),
        ("staff", "combined"),
    ]


def test_supplied_scores_take_precedence_and_missing_scores_are_computed(spark):
    all_blockers = "Few people, Few people with training, Cash, Habit"
    rows = (
        {},
        {
            "challenges": "Work faster, with fewer steps",
            "blockers": "Cash",
            "blockers_for_speed": all_blockers,
            "blockers_for_cost": all_blockers,
            "areas": "Selling",
            "decision_basis": "Figures, Gut feeling",
            "info_access_answer": " At once ",
        },
        {
            "strat_objective": "70.0",
            "know_transfer": "99",
            "info_access_answer": "at once",
        },
        {"score_1": "20", "score_2": "-1", "feedback_desc": "Our own words."},
        {"score_1": "61", "score_2": "13"},
    )
    scored_df = scoring.assign_feedback(
        scoring.with_scores(submissions(spark, *rows), FORM), SETTINGS.bands
    )
    assert collect_sorted(
        scored_df, "score_1", "score_2", "feedback_title", "feedback_desc"
    ) == [
        (0, 0, "Low / Any", "Little strain. Some know-how."),
        (1 + 2 + 3 + 1, 4 + 4, "Low / Any", "Little strain. Some know-how."),
        (60, 12, "High / Any", "Much strain. Some know-how."),
        (20, -1, "Low", "Our own words."),
        (61, 13, None, None),
    ]


def test_template_values_are_literal_in_prompts_and_sanitized_in_emails(spark):
    row = {
        "company_name": "A&B\r\nBcc: {{reflection}} $1",
        "respondent_email": " Anna@firm.example ",
        "areas": "Selling, Shop & yard",
        "shop_criticality": " slow ",
        "sales_criticality": "late",
        "market": "Locale",
        "employees": " 1-9",
    }
    prompts_df = messages.prepare_prompts(submissions(spark, row), SETTINGS)
    areas = "Shop & yard: slow\nSelling: late"
    profile = "employees: 1-9; market: Locale"
    assert collect_sorted(prompts_df, "system_message", "user_message") == [
        (None, "|".join([row["company_name"], areas, profile, "{{unknown}}"]))
    ]

    replies = [
        make_reply(1, "s0", " "),
        make_reply(2, "s0", "no", status=429),
        make_reply(3, "s0", "later", 2),
    ]
    replies += [make_reply(5, "s0", "tied", 1), make_reply(4, "s0", " <b>sì</b>\n", 1)]
    reflections_df = get_earliest_reflections(
        make_table_df(spark, "model_replies", replies)
    )
    emails_df = messages.render_emails(
        prompts_df.join(reflections_df, "submission_id"), SETTINGS.templates
    )
    expected_body = "<p>A&amp;B\r\nBcc: {{reflection}} $1 2 &lt;b&gt;sì&lt;/b&gt;</p>"
    assert emails_df.collect() == [
        (
            "s0",
            "Anna@firm.example",
            None,
            "For A&B Bcc: {{reflection}} $1",
            expected_body,
        )
    ]


def test_type_mismatches_do_not_affect_other_values(spark):
    payload = {
        "submission_id": " s ",
        "respondent_id": 12.0,
        "company_name": ["x"],
        "profile": "none",
        "calculated": {
            "Score_1": 7.5,
            "Score_2": " 9 ",
            "Info_access": 3.0,
            "know_transfer": 1,
        },
        "answers": {
            "challenges": ["cost", None, "speed", "cost", {"a": 1}, "unlisted"],
            "blockers": "cash",
            "challenge_blockers": {
                "cost": ["habit", "cash", "habit", 5],
                "speed": "cash",
            },
            "areas": [
                "shop",
                {"area": "sales", "criticality": " "},
                {"area": "sales", "criticality": "2"},
            ],
        },
    }
    unreadable_payloads = [
        None,
        "{",
        "[]",
        {"submission_id": 5},
        {"submission_id": " "},
        '{"submission_id":"a"}}',
    ]
    webhooks = [
        make_webhook(receipt_id, 0, body)
        for receipt_id, body in enumerate([payload, *unreadable_payloads])
    ]
    parsed_df = parse_payloads(make_table_df(spark, "survey_webhooks", webhooks))
    [row] = rows_of(
        extract_survey_fields(parsed_df, FORM).drop("receipt_id", "received_at")
    )
    [area] = row.pop("area_details")
    assert (area["area"], area["criticality"], row["blockers"]) == ("sales", None, [])
    assert {name: value for name, value in row.items() if value} == {
        "submission_id": " s ",
        "respondent_id": "12",
        "info_access": 3,
        "score_2": 9,
        "challenges": ["speed", "cost"],
        "areas": ["sales"],
        "challenge_links": [
            {"challenge": "speed", "blockers": []},
            {"challenge": "cost", "blockers": ["cash", "habit"]},
        ],
    }
    assert select_unreadable_payloads(parsed_df).count() == len(unreadable_payloads)


def test_redaction_removes_all_sensitive_values(spark):
    sensitive_columns = [
        "respondent_id",
        "company_name",
        "respondent_email",
        "blockers_notes",
        "added_later",
    ]
    sensitive_columns += [
        "shop_criticality",
        "shop_owner_name",
        "shop_owner_email",
        "info_access_answer",
    ]
    row = dict.fromkeys(sensitive_columns, "private") | {
        "areas": "Shop & yard, private",
        "sector": "Tessile",
    }
    rows = [row | {"submission_id": f"private {number}"} for number in (1, 1, 2)]
    redacted_rows = rows_of(
        safeguards.redact_submissions(submissions(spark, *rows), FORM)
    )
    assert [(row["areas"], row["sector"]) for row in redacted_rows] == [
        ("shop", "Tessile")
    ] * 2
    assert "private" not in str(redacted_rows)


def test_flags_each_reflection_format_violation(spark):
    cases = {
        "Gentilezza e cura.\r\n \r\n\nLa via.\nE poi.": (
            2,
            True,
            False,
            False,
            False,
            True,
        ),
        "Il solo paragrafo.": (1, True, False, False, False, False),
        "Il primo.\n\nDue.\n\nTre.\n\nQuattro.": (4, True, False, False, False, False),
        "The way.\n\nLa via.": (2, False, False, False, False, False),
        "¡SALVE! Il primo.\n\nDue.": (2, True, True, False, False, False),
        "Cordiali saluti e via.\n\nDue.": (2, True, False, False, False, True),
        "Il primo.\n\nDue.\nDistinti Saluti": (2, True, False, True, False, False),
        "Il primo: MUCH STRAIN.\n\nDue.": (2, True, False, False, True, False),
        "123": (1, False, False, False, False, False),
    }
    replies_df = make_table_df(
        spark,
        "model_replies",
        [make_reply(n, "s0", text) for n, text in enumerate(cases)],
    )
    checks_df = check_reflections(replies_df, SETTINGS.bands)
    assert collect_sorted(checks_df, *checks_df.columns[2:]) == list(cases.values())


def test_tone_review_distinguishes_reflection_quality_issues(spark):
    note = "Il ritardo degli incassi frena la consegna degli ordini nei mesi di punta."
    valid_reflection = "Se gli incassi tardano, ogni ordine pesa di più. Vale la pena capire da dove nasce."
    jargon = (
        "l'internazionalizzazione organizzativa interdipartimentale caratterizzante "
    )
    cases = {
        valid_reflection: ("ok", True, True, True, False),
        f"Ciao! {valid_reflection} 🙂": ("revise", False, True, True, False),
        f"Il ritardo, incassi e {jargon * 8}": ("revise", True, False, True, False),
        "Il mare è calmo e la luna splende.": ("revise", True, True, False, False),
        f"Si vede che {note}": ("revise", True, True, True, True),
    }
    replies = [make_reply(number, "s0", text) for number, text in enumerate(cases)]
    replies += [
        make_reply(8, "s1", valid_reflection),
        make_reply(9, "unknown", valid_reflection),
    ]
    replies += [
        make_reply(10, "s2", "I costi pesano. Vale la pena capirli."),
        make_reply(11, "s2", valid_reflection),
    ]
    submissions_df = submissions(
        spark, {"blockers_notes": note}, {}, {"challenges": "Spend less"}
    )
    reviewed_df = review_tone(
        make_table_df(spark, "model_replies", replies), submissions_df, FORM
    )
    review_columns = (
        "verdict",
        "is_professional",
        "is_accessible",
        "is_grounded",
        "restates_answers",
    )
    assert collect_sorted(reviewed_df, *review_columns) == [
        *cases.values(),
        *[("unjudged", True, True, None, False)] * 2,
        ("ok", True, True, True, False),
        ("revise", True, True, False, False),
    ]
