"""Master tables: the four survey modules cleaned, linked and labelled.

``pregnancy_master_frame`` gives one labelled row per birth (births left-linked to birth
extras and to the mother's answers); ``violence_master_frame`` one labelled row per woman
found in both the violence module and the respondents module. Both project each module down
to the columns they use before any shuffle, compute what they can before linking, and link
with ``skew_join`` so the placeholder key does not pile up in one task.

The functions taking ``(spark, tables_dir)`` are the runnable jobs; the ``*_frame`` functions
take DataFrames and can be reused on any source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.codes import clean_key, code_of, number_of
from casewise.operators.clean import (
    cast_codes,
    clean_keys,
    normalize_columns,
    present_columns,
    rename_present,
)
from casewise.operators.joins import (
    hot_keys,
    key_multiplicity,
    skew_join,
)
from casewise.operators.labels import (
    VIOLENCE_ITEM_PREFIXES,
    item_columns,
    pregnancy_risk,
    reported_items,
)
from casewise.plans import sqlparts as _q
from casewise.plans.studies import PREGNANCY, VIOLENCE, Study
from casewise.session import reliable_checkpoint
from casewise.sources.modules import (
    BIRTH_EXTRAS,
    BIRTHS,
    RESPONDENTS,
    VIOLENCE_ITEMS,
    read_module,
)

KEY = "CASEID"
BIRTH_INDEX = "MIDX"
EXTRAS_BIRTH_INDEX = "IDX94"

_EXTRA_ROWS = "__casewise_extra_rows"


# ---------------------------------------------------------------------------------------
# Cleaned modules
# ---------------------------------------------------------------------------------------

def clean_module(df: DataFrame, rename: dict[str, str] | None = None,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Normalise names, apply ``rename``, clean the case key and type every answer as a code.

    ``keep`` restricts (and orders) the output columns after the key; by default all columns
    are kept in table order.
    """
    df = normalize_columns(df)
    if rename:
        df = rename_present(df, rename)
    cols = [c for c in df.columns if c != KEY] if keep is None else present_columns(df.columns, keep)
    return cast_codes(clean_keys(df.select(KEY, *cols)), cols)


def clean_births_frame(births: DataFrame) -> DataFrame:
    return clean_module(births, keep=(BIRTH_INDEX, "M13", "M14", "M15"))


def clean_birth_extras_frame(extras: DataFrame) -> DataFrame:
    return clean_module(extras, rename={EXTRAS_BIRTH_INDEX: BIRTH_INDEX},
                        keep=(BIRTH_INDEX, "S411", "S413"))


def clean_respondents_frame(respondents: DataFrame) -> DataFrame:
    return clean_module(respondents,
                        keep=("V012", "V025", "V190", "V501", "V701", "V714", "V743A"))


def clean_violence_items_frame(items: DataFrame) -> DataFrame:
    return clean_module(items)


def clean_births(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births with clean keys and typed codes, one row per input row."""
    return clean_births_frame(read_module(spark, tables_dir, BIRTHS))


def clean_birth_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth extras with clean keys, the birth index renamed to MIDX."""
    return clean_birth_extras_frame(read_module(spark, tables_dir, BIRTH_EXTRAS))


def clean_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents with clean keys and typed codes; repeated rows and keys kept."""
    return clean_respondents_frame(read_module(spark, tables_dir, RESPONDENTS))


def clean_violence_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violence module with clean keys and every answer typed as a whole-number code."""
    return clean_violence_items_frame(read_module(spark, tables_dir, VIOLENCE_ITEMS))


# ---------------------------------------------------------------------------------------
# Feature resolution
# ---------------------------------------------------------------------------------------

def resolve_features(study: Study, modules: Sequence[DataFrame]) -> list[str]:
    """The wanted features that some module of the study has, in wanted order.

    A wanted column found in two modules would be ambiguous after linking, so that raises.
    """
    owners: dict[str, int] = {}
    for i, df in enumerate(modules):
        for c in normalize_columns(df).columns:
            if c in study.wanted_features:
                if c in owners:
                    raise ValueError(f"feature {c!r} occurs in more than one module of "
                                     f"{study.name}")
                owners[c] = i
    return [c for c in study.wanted_features if c in owners]


def _owned(df: DataFrame, wanted: Sequence[str], exclude: Sequence[str]) -> list[str]:
    return [c for c in present_columns(df.columns, wanted) if c not in exclude]


def _as_features(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    return {c: F.coalesce(number_of(df, c), F.lit(0.0)) for c in features}


# ---------------------------------------------------------------------------------------
# Pregnancy master
# ---------------------------------------------------------------------------------------

def pregnancy_master_frame(births: DataFrame, extras: DataFrame, respondents: DataFrame,
                           wanted: Sequence[str] = PREGNANCY.wanted_features) -> DataFrame:
    """One labelled row per birth, with the ``wanted`` features that a module has: births left-linked to extras on (CASEID, MIDX = IDX94),
    then to respondents on CASEID; repeated keys multiply rows.

    The label is judged on the raw codes, before missing features become 0.0. When birth
    extras supply no output column, the first link only multiplies rows, so extras are
    pre-aggregated to counts and the births cross one shuffle instead of two.
    """
    births = normalize_columns(births)
    extras = rename_present(normalize_columns(extras), {EXTRAS_BIRTH_INDEX: BIRTH_INDEX})
    respondents = normalize_columns(respondents)
    features = resolve_features(replace(PREGNANCY, wanted_features=tuple(wanted)),
                                [births, extras, respondents])
    keys = [KEY, BIRTH_INDEX]

    label_inputs = present_columns(births.columns, ("M14", "M15"))
    b_cols = sorted(set(_owned(births, features, keys)) | set(label_inputs),
                    key=births.columns.index)
    e_cols = _owned(extras, features, keys)
    r_cols = _owned(respondents, features, [KEY])

    b = births.select(clean_key(KEY).alias(KEY), code_of(births, BIRTH_INDEX).alias(BIRTH_INDEX),
                      *b_cols)
    e = extras.select(clean_key(KEY).alias(KEY), code_of(extras, BIRTH_INDEX).alias(BIRTH_INDEX),
                      *e_cols)
    r = respondents.select(clean_key(KEY).alias(KEY), *r_cols)

    m14 = code_of(b, "M14") if "M14" in b.columns else F.lit(None).cast("int")
    m15 = code_of(b, "M15") if "M15" in b.columns else F.lit(None).cast("int")
    b = b.withColumn(PREGNANCY.label, pregnancy_risk(m14, m15))

    hot = hot_keys(b, [KEY])
    if e_cols:
        # Extras supply output columns: link them row by row, materialise that link (its rows
        # come out of a shuffle, and salting needs a stable row order), then the respondents.
        linked = reliable_checkpoint(skew_join(b, e, keys, "left", hot=hot_keys(b, keys)))
        linked = skew_join(linked, r, [KEY], "left", hot=hot)
    else:
        # Extras only multiply rows. Their match counts per birth index are folded into one
        # map per case and merged with the respondents on the (small) right side, so the
        # births are shuffled once, on CASEID, for both links.
        right = extras_by_case(e).join(r, KEY, "full")
        linked = skew_join(b, right, [KEY], "left", hot=hot)
        times = F.greatest(F.coalesce(F.try_element_at(F.col(_EXTRA_ROWS), F.col(BIRTH_INDEX)),
                                      F.lit(1)), F.lit(1))
        linked = linked.withColumn(_EXTRA_ROWS, F.explode(F.sequence(F.lit(1), times))) \
            .drop(_EXTRA_ROWS)
    return linked.select(KEY, BIRTH_INDEX, F.col(PREGNANCY.label).cast("int"),
                         *[v.alias(k) for k, v in _as_features(linked, features).items()])


def extras_by_case(extras: DataFrame) -> DataFrame:
    """One row per case with repeated extras: a map from birth index to the number of extras rows
    with it, for those that have several.

    A single row leaves the births as they are, so it needs no entry. A map holds at most one
    entry per distinct birth index of the case, so its size is bounded by the birth-index range,
    however many rows the case has.
    """
    pairs = key_multiplicity(extras.where(F.col(BIRTH_INDEX).isNotNull()), [KEY, BIRTH_INDEX],
                             "n")
    return pairs.where(F.col("n") > 1).groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct(BIRTH_INDEX, "n"))).alias(_EXTRA_ROWS))


def pregnancy_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pregnancy-risk master: one labelled row per birth with eight features."""
    return pregnancy_master_frame(read_module(spark, tables_dir, BIRTHS),
                                  read_module(spark, tables_dir, BIRTH_EXTRAS),
                                  read_module(spark, tables_dir, RESPONDENTS))


# ---------------------------------------------------------------------------------------
# Violence master
# ---------------------------------------------------------------------------------------

def violence_master_frame(items: DataFrame, respondents: DataFrame) -> DataFrame:
    """One labelled row per violence-module row with a respondents record (inner link on
    CASEID; repeated keys multiply rows).

    Item columns are those whose name starts with D101 or D105. When they all sit in the
    violence module, the label is computed there, before the link, so only the key, the label
    and the features cross the shuffle.
    """
    items = normalize_columns(items)
    respondents = normalize_columns(respondents)
    features = resolve_features(VIOLENCE, [items, respondents])
    label = VIOLENCE.label
    r_items = [c for c in item_columns(respondents.columns, VIOLENCE_ITEM_PREFIXES) if c != KEY]

    v_cols = _owned(items, features, [KEY])
    r_cols = _owned(respondents, features, [KEY])
    if not r_items:
        v = items.select(clean_key(KEY).alias(KEY),
                         F.when(reported_items(items, item_columns(items.columns)) > 0, 1)
                         .otherwise(0).alias(label), *v_cols)
        r = respondents.select(clean_key(KEY).alias(KEY), *r_cols)
        linked = skew_join(v, r, [KEY], "inner")
    else:
        v_items = [c for c in item_columns(items.columns) if c != KEY]
        v = items.select(clean_key(KEY).alias(KEY), *v_items, *v_cols)
        r = respondents.select(clean_key(KEY).alias(KEY), *r_items, *r_cols)
        linked = skew_join(v, r, [KEY], "inner")
        linked = linked.withColumn(
            label, F.when(reported_items(linked, item_columns(linked.columns)) > 0, 1).otherwise(0))
    return linked.select(KEY, F.col(label).cast("int"),
                         *[v.alias(k) for k, v in _as_features(linked, features).items()])


def violence_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic-violence master: one labelled row per matched respondent, seven features."""
    return violence_master_frame(read_module(spark, tables_dir, VIOLENCE_ITEMS),
                                 read_module(spark, tables_dir, RESPONDENTS))


def master_frame(spark: SparkSession, tables_dir: str, study: Study) -> DataFrame:
    return pregnancy_master(spark, tables_dir) if study is PREGNANCY else \
        violence_master(spark, tables_dir)


def feature_list(spark: SparkSession, tables_dir: str, study: Study) -> list[str]:
    """The features a study's master holds, read from the module schemas only."""
    if study is PREGNANCY:
        names = (BIRTHS, BIRTH_EXTRAS, RESPONDENTS)
        modules = [read_module(spark, tables_dir, n) for n in names]
        modules[1] = rename_present(modules[1], {EXTRAS_BIRTH_INDEX: BIRTH_INDEX})
    else:
        modules = [read_module(spark, tables_dir, n) for n in (VIOLENCE_ITEMS, RESPONDENTS)]
    return resolve_features(study, modules)


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB) over the raw module tables, for tests
# ---------------------------------------------------------------------------------------

CLEAN_BIRTHS_SQL = f"""
SELECT {_q.clean_key('caseid')} AS CASEID, CAST(midx AS INTEGER) AS MIDX,
       {_q.text_code('m13')} AS M13, CAST(m14 AS INTEGER) AS M14, CAST(m15 AS INTEGER) AS M15
FROM births
"""

CLEAN_BIRTH_EXTRAS_SQL = f"""
SELECT {_q.clean_key('caseid')} AS CASEID, CAST(idx94 AS INTEGER) AS MIDX,
       CAST(s411 AS INTEGER) AS S411, CAST(s413 AS INTEGER) AS S413
FROM birth_extras
"""

CLEAN_RESPONDENTS_SQL = f"""
SELECT {_q.clean_key('caseid')} AS CASEID, CAST(v012 AS INTEGER) AS V012,
       CAST(v025 AS INTEGER) AS V025, CAST(v190 AS INTEGER) AS V190,
       CAST(v501 AS INTEGER) AS V501, {_q.text_code('v701')} AS V701,
       CAST(v714 AS INTEGER) AS V714, CAST(v743a AS INTEGER) AS V743A
FROM respondents
"""

CLEAN_VIOLENCE_ITEMS_SQL = f"""
SELECT {_q.clean_key('caseid')} AS CASEID, {_q.text_code('d101a')} AS D101A,
       d101b AS D101B, d101c AS D101C, d101d AS D101D, d101e AS D101E, d101f AS D101F,
       d103a AS D103A, d103b AS D103B, d103d AS D103D,
       d105a AS D105A, d105b AS D105B, d105c AS D105C, d105d AS D105D, d105e AS D105E,
       d105f AS D105F, d105g AS D105G, d105h AS D105H, d105i AS D105I, d105j AS D105J,
       d106 AS D106, d107 AS D107, d113 AS D113
FROM violence_items
"""

PREGNANCY_MASTER_SQL = f"""
WITH b AS (
  SELECT {_q.clean_key('caseid')} AS CASEID, midx AS MIDX, m13, m14, m15 FROM births),
e AS (SELECT {_q.clean_key('caseid')} AS CASEID, idx94 AS MIDX FROM birth_extras),
r AS (SELECT {_q.clean_key('caseid')} AS CASEID, v012, v501, v714, v701, v190 FROM respondents)
SELECT b.CASEID, CAST(b.MIDX AS INTEGER) AS MIDX,
       CASE WHEN b.m14 < 4 OR b.m15 IN (11, 12, 96) THEN 1 ELSE 0 END AS TARGET_RIESGO,
       {_q.feature('r.v012', 'V012')}, {_q.feature('r.v501', 'V501')},
       {_q.feature('r.v714', 'V714')}, {_q.feature(_q.text_number('r.v701'), 'V701')},
       {_q.feature(_q.text_number('b.m13'), 'M13')}, {_q.feature('b.m14', 'M14')},
       {_q.feature('b.m15', 'M15')}, {_q.feature('r.v190', 'V190')}
FROM b LEFT JOIN e ON b.CASEID = e.CASEID AND b.MIDX = e.MIDX
       LEFT JOIN r ON b.CASEID = r.CASEID
"""

_ITEMS = ["d101b", "d101c", "d101d", "d101e", "d101f", "d105a", "d105b", "d105c", "d105d",
          "d105e", "d105f", "d105g", "d105h", "d105i", "d105j"]
_REPORTED_SQL = " + ".join(
    [f"(CASE WHEN {_q.text_code('d101a')} IN (1, 2) THEN 1 ELSE 0 END)"]
    + [f"(CASE WHEN {c} IN (1, 2) THEN 1 ELSE 0 END)" for c in _ITEMS])

VIOLENCE_MASTER_SQL = f"""
WITH v AS (
  SELECT {_q.clean_key('caseid')} AS CASEID, ({_REPORTED_SQL}) AS reported, d113
  FROM violence_items),
r AS (SELECT {_q.clean_key('caseid')} AS CASEID, v501, v701, v714, v743a, v025, v190
      FROM respondents)
SELECT v.CASEID, CASE WHEN v.reported > 0 THEN 1 ELSE 0 END AS TARGET_VIOLENCIA,
       {_q.feature('r.v501', 'V501')}, {_q.feature(_q.text_number('r.v701'), 'V701')},
       {_q.feature('r.v714', 'V714')}, {_q.feature('r.v743a', 'V743A')},
       {_q.feature('v.d113', 'D113')}, {_q.feature('r.v025', 'V025')},
       {_q.feature('r.v190', 'V190')}
FROM v JOIN r ON v.CASEID = r.CASEID
"""
