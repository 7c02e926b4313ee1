"""Parse the form's wide-format export into submissions.

A *submission*, whether from the export or a webhook, has the ``SUBMISSION_FIELDS`` with an array
of option codes for each multi-select question, and two arrays of structs in option order:

* ``challenge_links``: each selected ``challenge`` with the ``blockers`` linked to it;
* ``area_details``: each selected ``area`` with its ``area_label`` and the ``AREA_DETAILS``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    arrays_zip,
    assert_true,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from feedloom.functions.constants import typed_literal, string_array_literal
from feedloom.functions.text import ascii_upper, trim, trim_to_null
from feedloom.sources.feed_folder import read_feed_files, read_header
from feedloom.sources.files import list_files
from feedloom.sources.form import (
    AREA_DETAILS,
    MULTI_SELECT,
    SCALAR_FIELDS,
    Form,
    parse_scalar,
)
from feedloom.sources.layouts import FeedLayout
from feedloom.sources.tables import read_table

LABEL_SEPARATOR = ", "


def load_submissions(
    spark: SparkSession, tables_dir: str, form: Form | None = None
) -> DataFrame:
    """Load submissions from ``tables_dir``. ``form`` defaults to the one stored there."""
    export = read_table(spark, tables_dir, "survey_export")
    return read_survey_export(export, form or Form.from_tables(spark, tables_dir))


def read_export_csv(
    spark: SparkSession, path: str, header_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the export from a CSV file or directory, renaming columns with ``header_map``.

    Answers contain line breaks, and Spark's multiline CSV reader cannot split a file across tasks,
    so the supplier feed reader is used instead. All files must have the same header row.
    """
    listing = list_files(spark, [path])
    headers = read_header(listing, ",")
    layout = FeedLayout(",", tuple(f"column_{index}" for index in range(len(headers))))
    header_check = assert_true(
        F.array(*layout.fields) == string_array_literal(headers),
        "The export's files have different headers",
    )
    is_data_row = when(col("record_no") > 1, True).otherwise(header_check.isNotNull())
    data_rows = (
        read_feed_files(listing, layout).where(is_data_row).select(*layout.fields)
    )
    return data_rows.toDF(
        *((header_map or {}).get(header, header) for header in headers)
    )


def read_survey_export(
    export: DataFrame, form: Form, raw: Sequence[str] = ()
) -> DataFrame:
    """Return one submission per id. Columns in ``raw`` are also kept uncleaned, as ``raw_*``."""
    with_selections = export.withColumns(
        {f"_{q}": _selected_codes(export, form, q) for q in MULTI_SELECT}
    )
    parsed = with_selections.select(
        "submission_id",
        *(parse_scalar(name, _cell(export, name)) for name in SCALAR_FIELDS),
        *(array_compact(f"_{question}").alias(question) for question in MULTI_SELECT),
        _challenge_links(export, form, col("_challenges")).alias("challenge_links"),
        _area_details(export, form, col("_areas")).alias("area_details"),
        *(_cell(export, name).alias(f"raw_{name}") for name in raw),
    )
    return _deduplicate_submissions(parsed)


def read_option_selections(export: DataFrame, form: Form) -> DataFrame:
    """Return one row per submission and multi-select ``question``, with per-option ``marks``.

    The export encodes each answer twice. Each mark holds the option's nullable ``checkbox`` value,
    whether it is ``listed`` in the combined answer, and the resulting ``selected`` flag.
    """

    def parse_encodings(question: str) -> Column:
        checkboxes = transform(_checkbox_cells(export, form, question), _parse_checkbox)
        listed = _match_option_labels(_cell(export, question), form, question)
        return struct(checkboxes.alias("checkbox"), listed.alias("listed")).alias(
            question
        )

    def build_marks(question: str) -> Column:
        options = form.option_array(question)
        encodings = col(question)
        arrays = {
            "code": options.code,
            "label": options.label,
            "checkbox": encodings.checkbox,
            "listed": encodings.listed,
            "selected": zip_with(encodings.checkbox, encodings.listed, _is_selected),
        }
        zipped = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
        return struct(lit(question).alias("question"), zipped.alias("marks"))

    parsed = _deduplicate_submissions(
        export.select("submission_id", *map(parse_encodings, MULTI_SELECT))
    )
    return parsed.select(
        "submission_id", inline(F.array(*map(build_marks, MULTI_SELECT)))
    )


def _deduplicate_submissions(df: DataFrame) -> DataFrame:
    """Deduplicate by id; rows sharing one are copies. Apply last to shuffle only needed columns."""
    return df.dropDuplicates(["submission_id"])


def _selected_codes(export: DataFrame, form: Form, question: str) -> Column:
    """Return an array with one element per option: its code if selected, otherwise null."""
    checkboxes = transform(_checkbox_cells(export, form, question), _parse_checkbox)
    listed = _match_option_labels(_cell(export, question), form, question)
    return _codes_where(zip_with(checkboxes, listed, _is_selected), form, question)


def _is_selected(checkbox: Column, listed: Column) -> Column:
    return coalesce(checkbox, listed)


def _parse_checkbox(cell: Column) -> Column:
    """Parse a checkbox as a boolean. Try an exact match first, as few cells need normalizing."""
    lookup = typed_literal({"TRUE": True, "FALSE": False}, "map<string,boolean>")
    return coalesce(lookup[cell], lookup[ascii_upper(trim(cell))])


def _match_option_labels(combined_answer: Column, form: Form, question: str) -> Column:
    """Return one flag per option indicating whether the combined answer contains its label.

    Labels contain commas and share prefixes, so a match requires a separator on both sides.
    """
    sep = LABEL_SEPARATOR
    labels = string_array_literal(
        sep + option.label + sep for option in form.options(question)
    )
    answer = coalesce(concat(lit(sep), trim(combined_answer), lit(sep)), lit(""))
    # As an argument the answer is evaluated once; inside the lambda it would be once per label.
    repeated_answer = array_repeat(answer, len(form.options(question)))
    return zip_with(repeated_answer, labels, lambda text, label: text.contains(label))


def _codes_where(flags: Column, form: Form, question: str) -> Column:
    return zip_with(
        flags, form.code_array(question), lambda flag, code: when(flag, code)
    )


def _challenge_links(export: DataFrame, form: Form, selections: Column) -> Column:
    def build_link(challenge: Column, cell: Column) -> Column:
        blockers = array_compact(
            _codes_where(_match_option_labels(cell, form, "blockers"), form, "blockers")
        )
        link = struct(challenge.alias("challenge"), blockers.alias("blockers"))
        return when(challenge.isNotNull(), link)

    cells = _cells(
        export, (f"blockers_for_{o.code}" for o in form.options("challenges"))
    )
    return array_compact(zip_with(selections, cells, build_link))


def _area_details(export: DataFrame, form: Form, selections: Column) -> Column:
    codes = [option.code for option in form.options("areas")]
    details = (
        transform(
            _cells(export, (f"{code}_{name}" for code in codes)), trim_to_null
        ).alias(name)
        for name in AREA_DETAILS
    )
    labels = form.option_array("areas").label
    all_areas = arrays_zip(
        selections.alias("area"), labels.alias("area_label"), *details
    )
    return F.filter(all_areas, lambda entry: entry.area.isNotNull())


def _checkbox_cells(export: DataFrame, form: Form, question: str) -> Column:
    return _cells(export, (option.key for option in form.options(question)))


def _cell(export: DataFrame, name: str) -> Column:
    return expr(_cell_sql(export, name))


def _cells(export: DataFrame, names: Iterable[str]) -> Column:
    cells = ", ".join(_cell_sql(export, name) for name in names)
    return expr(f"CAST(array({cells}) AS ARRAY<STRING>)")


def _cell_sql(export: DataFrame, name: str) -> str:
    """Return SQL that casts a column to string, using null if it is missing from the export."""
    quoted = "`" + name.replace("`", "``") + "`"
    return f"CAST({quoted if name in export.columns else 'NULL'} AS STRING)"
