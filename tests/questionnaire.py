"""A sample questionnaire and submission builders. Companies, people and addresses are fictional."""

import json

from feedloom.session import create_local_dataframe
from feedloom.sources.form import Band, FeedbackSettings, Form, Option
from feedloom.sources.survey_export import read_survey_export
from tests.builders import at_hour

_LABELS = {
    "challenges": {"speed": "Work faster, with fewer steps", "cost": "Spend less"},
    "blockers": {
        "staff": "Few people",
        "skills": "Few people with training",
        "cash": "Cash",
        "habit": "Habit",
    },
    "areas": {"shop": "Shop & yard", "sales": "Selling"},
    "decision_basis": {"gut": "Gut feeling", "figures": "Figures"},
    "info_access_answer": {"never": "Never", "always": "At once"},
}

# Each question's options score 0, 4, 8 and 12 points in the order listed.
FORM = Form(
    {
        question: [
            Option(f"{question}_{code}", code, label, points=4 * index)
            for index, (code, label) in enumerate(labels.items())
        ]
        for question, labels in _LABELS.items()
    }
)

SETTINGS = FeedbackSettings(
    FORM,
    [
        Band(2, "strategic_tension", 20, 60, "High", "Much strain."),
        Band(1, "strategic_tension", 0, 20, "Low", "Little strain."),
        Band(3, "epistemic_maturity", 0, 12, "Any", "Some know-how."),
    ],
    {
        "user_prompt": "{{company_name}}|{{area_criticalities}}|{{company_profile}}|{{unknown}}",
        "email_subject": "For {{company_name}}",
        "email_html": "<p>{{company_name}} {{score_1}} {{reflection}}</p>",
    },
)


def export(spark, *rows: dict):
    """Build a survey export with only the columns the rows use. IDs default to s0, s1, etc."""
    rows = [{"submission_id": f"s{index}", **row} for index, row in enumerate(rows)]
    columns = dict.fromkeys(
        name for row in [{"submission_id": None}, *rows] for name in row
    )
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    )


def submissions(spark, *rows: dict):
    return read_survey_export(export(spark, *rows), FORM)


def make_webhook(receipt_id: int, hour: float, payload) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"receipt_id": receipt_id, "received_at": at_hour(hour), "payload": text}


def make_reply(
    reply_id: int, submission_id: str, text: str | None, hour: float = 0, status=200
) -> dict:
    return {
        "reply_id": reply_id,
        "submission_id": submission_id,
        "attempt": 1,
        "replied_at": at_hour(hour),
        "http_status": status,
        "reply_text": text,
    }
