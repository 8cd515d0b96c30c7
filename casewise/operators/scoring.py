"""Scoring-service requests: parse, validate, align to the model's inputs, score, format.

Every step is a per-row expression or a model transform, with no join or aggregation, so the
same function scores a batch table and a stream. Invalid requests are not dropped: their model
inputs are filled with zeros so the pipeline keeps the row, and their outputs are then nulled
and an ``error`` says what was wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.functions.codes import text_to_number
from casewise.operators.models import model_inputs, positive_probability
from casewise.plans.studies import (
    ALERT_NO,
    ALERT_YES,
    PROBABILITY_DECIMALS,
    REQUEST_FIELDS,
    STUDIES,
    Study,
)

BODY = "body"
IS_OBJECT = "is_object"
BAD_FIELDS = "bad_fields"
ERROR = "error"
_PARSED = "__casewise_parsed"
_CORRUPT = "__casewise_corrupt"
_NUMBERS = "__casewise_numbers"
_BODY = "body"
_WHOLE = "__casewise_whole"
BAD_BODY = "body"


def _body_schema(fields: Sequence[str]) -> T.StructType:
    body = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return T.StructType([T.StructField(_BODY, body), T.StructField(_WHOLE, T.IntegerType()),
                         T.StructField(_CORRUPT, T.StringType())])


def parse_requests(df: DataFrame, fields: Sequence[str] = REQUEST_FIELDS, body: str = BODY
                   ) -> DataFrame:
    """Add ``is_object`` and one double column per field from a JSON body column.

    Field names match exactly, case included. A value counts when it is a JSON number or text
    that reads as a finite number after trimming; missing fields, JSON null, NaN, other text
    and every field of a body that is not a JSON object are null. Each body is parsed once.
    """
    # The parser stops after the first value. Set in an object with a mark behind it, a body
    # counts only if nothing after it hides the mark. A body could bring fields of that object
    # along, so it must also be the only value of a list.
    framed = F.concat(F.lit(f'{{"{_BODY}":'), F.col(body), F.lit(f',"{_WHOLE}":1}}'))
    parsed = F.from_json(framed, _body_schema(fields),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                          "allowSingleQuotes": "false"})
    # A generator keeps filters above it, which would otherwise repeat the parsing.
    out = df.select("*", F.explode(F.array(parsed)).alias(_PARSED))
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    is_object = F.coalesce(alone & F.col(f"{_PARSED}.{_BODY}").isNotNull()
                           & (F.col(f"{_PARSED}.{_WHOLE}") == 1)
                           & F.col(f"{_PARSED}.{_CORRUPT}").isNull(), F.lit(False))
    out = out.withColumn(IS_OBJECT, is_object)
    # Written out field by field, and again in every filter above, the conversion grows into a
    # method that is too long for the JVM to compile. One lambda and a generator keep it short.
    numbers = F.transform(F.array(*[F.col(f"{_PARSED}.{_BODY}.{f}") for f in fields]),
                          text_to_number)
    out = out.select("*", F.explode(F.array(F.when(F.col(IS_OBJECT), numbers))).alias(_NUMBERS))
    return out.withColumns({f: F.get(_NUMBERS, F.lit(i)) for i, f in enumerate(fields)}).drop(
        _PARSED, _NUMBERS)


def bad_fields(form: Sequence[str]) -> Column:
    """Over parsed requests: 'body' when the body is not a JSON object, else the form fields
    without a usable value, comma-separated in form order; null when the request is valid."""
    listed = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in form])
    return F.when(~F.col(IS_OBJECT), F.lit(BAD_BODY)).otherwise(F.nullif(listed, F.lit("")))


def bad_fields_by_study(studies: Sequence[Study] = STUDIES, study_col: str = "study") -> Column:
    """``bad_fields`` with each row checked against its own study's form; a row naming no
    known study is reported as 'study'."""
    expr = None
    for s in studies:
        cond = F.col(study_col) == s.name
        expr = F.when(cond, bad_fields(s.request_fields)) if expr is None else \
            expr.when(cond, bad_fields(s.request_fields))
    return expr.otherwise(F.lit("study"))


def error_message(bad: Column) -> Column:
    """Readable error for a request's problems (null when there are none)."""
    return (F.when(bad.isNull(), F.lit(None).cast("string"))
            .when(bad == BAD_BODY, F.lit("body is not a JSON object"))
            .when(bad == "study", F.lit("unknown study"))
            .otherwise(F.concat(F.lit("missing or non-numeric fields: "), bad)))


def align_features(df: DataFrame, inputs: Sequence[str], default: float = 0.0) -> DataFrame:
    """Make every model input a non-null double: the request's value when it has one, else
    ``default``; inputs the form never asks for are filled the same way."""
    return df.withColumns({
        c: (F.coalesce(F.col(c).cast("double"), F.lit(default)) if c in df.columns
            else F.lit(default)) for c in inputs
    })


def decision_columns(study: Study, valid: Column) -> list[Column]:
    """Class, rounded probability and alert for valid rows, nulls for invalid ones."""
    cls = F.col("prediction").cast("int")
    return [
        F.when(valid, cls).alias(study.class_field),
        F.when(valid, F.bround(positive_probability(), PROBABILITY_DECIMALS)).alias("probabilidad"),
        F.when(valid, F.when(cls == 1, F.lit(ALERT_YES)).otherwise(F.lit(ALERT_NO))).alias("alerta"),
    ]


def score_study_requests(requests: DataFrame, model: PipelineModel, study: Study,
                         keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """One decision row per request of ``study`` (all rows of ``requests`` are taken as
    that study's): kept columns, class, probabilidad, alerta and error."""
    inputs = model_inputs(model)
    fields = list(dict.fromkeys([*study.request_fields, *inputs]))
    parsed = parse_requests(requests, fields)
    checked = parsed.withColumn(BAD_FIELDS, bad_fields(study.request_fields))
    aligned = align_features(checked, inputs)
    valid = F.col(BAD_FIELDS).isNull()
    return model.transform(aligned).select(
        *keep, *decision_columns(study, valid), error_message(F.col(BAD_FIELDS)).alias(ERROR))


def score_all_requests(requests: DataFrame, models: dict[str, PipelineModel],
                       studies: Sequence[Study] = STUDIES, keep: Sequence[str] = ("request_id",)
                       ) -> DataFrame:
    """Decisions for a mixed table of requests, each scored by its own study's model.

    Each study's rows are selected by a filter on ``study`` (pushed into the scan) and scored
    by that study's pipeline only, so every row pays for one model; the branches are then
    stacked. This costs less than running every model over every row, because a model
    transform is far more expensive per row than reading the row again. The output has both
    class columns; a row's other study's class is null. Rows of a study without a model, or
    of an unknown study, are kept with an error.
    """
    class_fields = [s.class_field for s in studies]
    parts = []
    for s in studies:
        rows = requests.where(F.col("study") == s.name)
        if s.name in models:
            scored = score_study_requests(rows, models[s.name], s, [*keep, "study"])
        else:
            scored = rows.select(*keep, "study", F.lit(None).cast("int").alias(s.class_field),
                                 F.lit(None).cast("double").alias("probabilidad"),
                                 F.lit(None).cast("string").alias("alerta"),
                                 F.lit("no model for this study").alias(ERROR))
        parts.append(scored.select(
            *keep, "study",
            *[F.col(c) if c == s.class_field else F.lit(None).cast("int").alias(c)
              for c in class_fields], "probabilidad", "alerta", ERROR))
    known = [s.name for s in studies]
    other = requests.where(~F.col("study").isin(*known) | F.col("study").isNull()).select(
        *keep, "study", *[F.lit(None).cast("int").alias(c) for c in class_fields],
        F.lit(None).cast("double").alias("probabilidad"), F.lit(None).cast("string").alias("alerta"),
        F.lit("unknown study").alias(ERROR))
    out = other
    for p in parts:
        out = out.unionByName(p)
    return out
