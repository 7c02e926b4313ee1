"""Generate each submission's reflection with a text model, or select it from recorded replies."""

import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedloom.functions.text import trim, trim_to_null
from feedloom.operators.groups import first_per_key
from feedloom.operators.tasks import repartition_for_parallelism


@dataclass(frozen=True)
class ModelSettings:
    """Generation parameters passed to the model on every call."""

    temperature: float = 0.7
    top_p: float = 1.0
    response_format: str = "text"
    reasoning_effort: str = "medium"


DEFAULT_MODEL_SETTINGS = ModelSettings()

# Takes the submission id, the system message, the user message and the settings. Spark may run a
# task twice, so a client should use the submission id as its idempotency key.
TextModel = Callable[[str, str | None, str | None, ModelSettings], str]

_RESULT_COLUMNS = ("submission_id", "reflection", "error")


class DigestModel:
    """Stub model for dry runs that returns the SHA-256 of its prompts and rejects long ones."""

    def __init__(self, max_prompt_length: int = 4_000):
        self.max_prompt_length = max_prompt_length

    def __call__(
        self,
        submission_id: str,
        system_message: str | None,
        user_message: str | None,
        settings: ModelSettings,
    ) -> str:
        if user_message is None or len(user_message) > self.max_prompt_length:
            raise ValueError("prompt rejected")
        return hashlib.sha256(
            f"{system_message or ''}\n{user_message}".encode()
        ).hexdigest()


def generate_reflections(
    prompts: DataFrame,
    model_factory: Callable[[], TextModel],
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
    concurrency_per_task: int = 1,
    max_tasks: int | None = None,
) -> DataFrame:
    """Call the model for each prompt and return either a ``reflection`` or an ``error``.

    Each task creates its own client with ``model_factory`` and keeps ``concurrency_per_task`` calls
    in flight. There is one task per shuffle partition, up to ``max_tasks``. Each evaluation of the
    result calls the model again, so persist it before use.
    """
    schema = pa.schema((name, pa.string()) for name in _RESULT_COLUMNS)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        send_request = partial(_call_model, model_factory(), settings)
        with ThreadPoolExecutor(concurrency_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(send_request, batch.to_pylist())), schema
                )

    requests_df = prompts.select("submission_id", "system_message", "user_message")
    results_df = repartition_for_parallelism(
        requests_df, "submission_id", max_tasks=max_tasks
    ).mapInArrow(
        process_partition, ", ".join(f"{name} string" for name in _RESULT_COLUMNS)
    )
    return results_df.withColumns(
        {name: lit(value) for name, value in asdict(settings).items()}
    )


def _call_model(model: TextModel, settings: ModelSettings, request: dict) -> dict:
    """Call the model, recording any exception as ``error`` so other submissions are unaffected."""
    try:
        reflection = model(*request.values(), settings)
        if not isinstance(reflection, str) or not reflection.strip():
            raise ValueError("the model returned no text")
    except Exception as exc:
        return request | {"error": str(exc) or type(exc).__name__}
    return request | {"reflection": reflection}


def is_usable_reply() -> Column:
    """Return whether a recorded reply has HTTP status 200 and non-blank text."""
    return (
        col("http_status").eqNullSafe(200) & trim_to_null(col("reply_text")).isNotNull()
    )


def filter_usable_replies(replies: DataFrame) -> DataFrame:
    """Return the usable replies, with their trimmed text as ``reflection``."""
    return replies.where(is_usable_reply()).select(
        "reply_id",
        "submission_id",
        "replied_at",
        trim(col("reply_text")).alias("reflection"),
    )


def get_earliest_reflections(replies: DataFrame) -> DataFrame:
    """Return the earliest usable reply for each submission as its ``reflection``."""
    earliest_df = first_per_key(
        filter_usable_replies(replies), ["submission_id"], ["replied_at", "reply_id"]
    )
    return earliest_df.select("submission_id", "reflection")
