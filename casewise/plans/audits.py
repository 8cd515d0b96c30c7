"""Audits of case keys and module links.

These jobs explain the row counts of the masters: which raw key spellings collapse to which
clean key, which keys repeat inside a module and multiply rows when linked, how many rows each
link matches and produces, and which rows a link loses. Every count is computed by
pre-aggregating each module to one row per key (or per raw spelling) before anything is
joined, so the placeholder key, however frequent, becomes a single row before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.codes import clean_key, code_of, has_other_space
from casewise.operators.clean import rename_present
from casewise.operators.joins import skew_join
from casewise.operators.labels import item_columns, reported_items
from casewise.plans import sqlparts as _q
from casewise.plans.masters import BIRTH_INDEX, EXTRAS_BIRTH_INDEX, KEY
from casewise.sources.modules import (
    BIRTH_EXTRAS,
    BIRTHS,
    RESPONDENTS,
    SURVEY_MODULES,
    VIOLENCE_ITEMS,
    read_module,
)

_MATCHED = "__casewise_matched"


def _modules(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_module(spark, tables_dir, name) for name in SURVEY_MODULES}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _spelling_counts(modules: dict[str, DataFrame]) -> DataFrame:
    """(module, raw_caseid, n_rows): one row per module and raw key spelling."""
    return _union([
        df.groupBy(F.col(KEY).alias("raw_caseid")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("module"), "raw_caseid", "n_rows")
        for name, df in modules.items()
    ])


def caseid_normalization_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw case key spelling per module, with its clean key and row count."""
    counts = _spelling_counts(_modules(spark, tables_dir))
    return counts.select(
        "module", "raw_caseid", clean_key("raw_caseid").alias("clean_caseid"),
        F.col("n_rows").cast("bigint"),
        has_other_space(clean_key("raw_caseid")).alias("has_other_space"))


def caseid_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per clean key over all modules: raw spellings and rows per module."""
    counts = _spelling_counts(_modules(spark, tables_dir)).withColumn(
        "clean_caseid", clean_key("raw_caseid"))

    def rows_of(module: str):
        return F.coalesce(F.sum(F.when(F.col("module") == module, F.col("n_rows"))), F.lit(0)) \
            .cast("bigint")

    return counts.groupBy("clean_caseid").agg(
        F.count_distinct("raw_caseid").cast("bigint").alias("spellings"),
        rows_of(BIRTHS).alias("births_rows"),
        rows_of(BIRTH_EXTRAS).alias("extras_rows"),
        rows_of(RESPONDENTS).alias("respondent_rows"),
        rows_of(VIOLENCE_ITEMS).alias("violence_rows"))


def _module_keys(name: str, df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The module with a clean key, its birth index as MIDX (null for respondent modules)."""
    if name == BIRTH_EXTRAS:
        df = rename_present(df, {EXTRAS_BIRTH_INDEX: BIRTH_INDEX})
    other = [c for c in df.columns if c not in (KEY, BIRTH_INDEX)]
    midx = code_of(df, BIRTH_INDEX) if name in (BIRTHS, BIRTH_EXTRAS) else \
        F.lit(None).cast("int")
    return df.select(clean_key(KEY).alias(KEY), midx.alias(BIRTH_INDEX), *other), other


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by two or more rows of a module, with how many of those rows differ."""
    frames = []
    for name, df in _modules(spark, tables_dir).items():
        keyed, other = _module_keys(name, df)
        # Distinct rows per key: first collapse identical rows (nulls compare equal in
        # grouping), then count the collapsed rows per key.
        per_row = keyed.groupBy(KEY, BIRTH_INDEX, *other).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy(KEY, BIRTH_INDEX).agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        frames.append(per_key.where(F.col("n_rows") >= 2)
                      .select(F.lit(name).alias("module"), KEY, BIRTH_INDEX, "n_rows",
                              "distinct_rows"))
    return _union(frames)


def module_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct clean keys and exactly repeated rows of each raw module."""
    frames = []
    for name, df in _modules(spark, tables_dir).items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(distinct_rows.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count_distinct(clean_key(KEY)).cast("bigint").alias("distinct_keys"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_raw_rows"),
        ).select(F.lit(name).alias("module"), "n_rows", "distinct_keys",
                 (F.col("n_rows") - F.col("distinct_raw_rows")).alias("repeated_rows")))
    return _union(frames)


def _key_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _link_row(link: str, left: DataFrame, right: DataFrame, keys: list[str], inner: bool
              ) -> DataFrame:
    """left_rows, matched_rows, unmatched_rows and output_rows of one link, from per-key
    counts of both sides (the join then sees one row per key)."""
    lk = _key_counts(left, keys, "ln")
    rk = _key_counts(right, keys, "rn")
    joined = lk.join(rk, keys, "left")
    matched = F.col("rn").isNotNull()
    out = F.col("ln") * (F.col("rn") if inner else F.coalesce(F.col("rn"), F.lit(1)))
    return joined.agg(
        F.coalesce(F.sum("ln"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("ln"))), F.lit(0)).cast("bigint")
        .alias("matched_rows"),
        F.coalesce(F.sum(F.when(~matched, F.col("ln"))), F.lit(0)).cast("bigint")
        .alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(matched | F.lit(not inner), out)), F.lit(0)).cast("bigint")
        .alias("output_rows"),
    ).select(F.lit(link).alias("link"), "left_rows", "matched_rows", "unmatched_rows",
             "output_rows")


def linkage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rates and output sizes of the three links that build the masters."""
    m = _modules(spark, tables_dir)
    births = m[BIRTHS].select(clean_key(KEY).alias(KEY), code_of(m[BIRTHS], BIRTH_INDEX)
                              .alias(BIRTH_INDEX))
    extras = m[BIRTH_EXTRAS]
    extras = extras.select(clean_key(KEY).alias(KEY),
                           code_of(extras, EXTRAS_BIRTH_INDEX).alias(BIRTH_INDEX))
    resp = m[RESPONDENTS].select(clean_key(KEY).alias(KEY))
    viol = m[VIOLENCE_ITEMS].select(clean_key(KEY).alias(KEY))
    return _union([
        _link_row("births_extras", births, extras, [KEY, BIRTH_INDEX], inner=False),
        _link_row("births_respondents", births, resp, [KEY], inner=False),
        _link_row("violence_respondents", viol, resp, [KEY], inner=True),
    ])


def _without_match(left: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Left rows whose key has no right row (an anti join run as a salted left join against
    the distinct right keys, so a hot left key is spread over tasks)."""
    marked = right_keys.distinct().withColumn(_MATCHED, F.lit(True))
    return skew_join(left, marked, [KEY], "left").where(F.col(_MATCHED).isNull()).drop(_MATCHED)


def unmatched_births(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births rows whose clean key finds no respondents record, raw spelling kept."""
    births = read_module(spark, tables_dir, BIRTHS)
    resp = read_module(spark, tables_dir, RESPONDENTS)
    left = births.select(F.col(KEY).alias("raw_caseid"), clean_key(KEY).alias(KEY),
                         code_of(births, BIRTH_INDEX).alias(BIRTH_INDEX))
    return _without_match(left, resp.select(clean_key(KEY).alias(KEY))).select(
        "raw_caseid", KEY, BIRTH_INDEX)


def unmatched_violence_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violence rows without a respondents record, and whether they report violence."""
    items = read_module(spark, tables_dir, VIOLENCE_ITEMS)
    resp = read_module(spark, tables_dir, RESPONDENTS)
    reported = F.when(reported_items(items, item_columns(items.columns)) > 0, 1).otherwise(0)
    left = items.select(F.col(KEY).alias("raw_caseid"), clean_key(KEY).alias(KEY),
                        reported.alias("reported"))
    return _without_match(left, resp.select(clean_key(KEY).alias(KEY))).select(
        "raw_caseid", KEY, "reported")


def link_births_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every birth with its mother's answers copied on (left link on the clean key)."""
    births = read_module(spark, tables_dir, BIRTHS)
    resp = read_module(spark, tables_dir, RESPONDENTS)
    b = births.select(clean_key(KEY).alias(KEY), code_of(births, BIRTH_INDEX).alias(BIRTH_INDEX),
                      code_of(births, "M14").alias("M14"), code_of(births, "M15").alias("M15"))
    answers = ["V012", "V025", "V190", "V501", "V701", "V714", "V743A"]
    r = resp.select(clean_key(KEY).alias(KEY), *[code_of(resp, c).alias(c) for c in answers])
    return skew_join(b, r, [KEY], "left").select(KEY, BIRTH_INDEX, "M14", "M15", *answers)


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

def _all_spellings_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{m}' AS module, caseid AS raw_caseid, count(*) AS n_rows FROM {m} GROUP BY caseid"
        for m in SURVEY_MODULES)


CASEID_NORMALIZATION_MAP_SQL = f"""
SELECT module, raw_caseid, {_q.clean_key('raw_caseid')} AS clean_caseid,
       CAST(n_rows AS BIGINT) AS n_rows,
       regexp_matches({_q.clean_key('raw_caseid')},
                      '[\\s\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{85}}]')
         AS has_other_space
FROM ({_all_spellings_sql()})
"""

CASEID_CENSUS_SQL = f"""
WITH s AS ({_all_spellings_sql()})
SELECT {_q.clean_key('raw_caseid')} AS clean_caseid,
       CAST(count(DISTINCT raw_caseid) AS BIGINT) AS spellings,
       CAST(coalesce(sum(n_rows) FILTER (WHERE module = 'births'), 0) AS BIGINT) AS births_rows,
       CAST(coalesce(sum(n_rows) FILTER (WHERE module = 'birth_extras'), 0) AS BIGINT)
         AS extras_rows,
       CAST(coalesce(sum(n_rows) FILTER (WHERE module = 'respondents'), 0) AS BIGINT)
         AS respondent_rows,
       CAST(coalesce(sum(n_rows) FILTER (WHERE module = 'violence_items'), 0) AS BIGINT)
         AS violence_rows
FROM s GROUP BY 1
"""

_VIOLENCE_OTHER = ("d101a, d101b, d101c, d101d, d101e, d101f, d103a, d103b, d103d, d105a, "
                   "d105b, d105c, d105d, d105e, d105f, d105g, d105h, d105i, d105j, d106, d107, "
                   "d113")
_DUP_PARTS = [
    ("births", "midx", "m13, m14, m15"),
    ("birth_extras", "idx94", "s411, s413"),
    ("respondents", "NULL", "v012, v025, v190, v501, v701, v714, v743a"),
    ("violence_items", "NULL", _VIOLENCE_OTHER),
]

DUPLICATE_KEYS_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS module, CASEID, CAST(MIDX AS INTEGER) AS MIDX,
       CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT {_q.clean_key('caseid')} AS CASEID, {k} AS MIDX, {o}, count(*) AS n
      FROM {m} GROUP BY ALL)
GROUP BY CASEID, MIDX HAVING sum(n) >= 2
""" for m, k, o in _DUP_PARTS)

MODULE_ROW_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS module, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT {_q.clean_key('caseid')}) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {m})) AS BIGINT)
         AS repeated_rows
FROM {m}
""" for m in SURVEY_MODULES)

_B = f"SELECT {_q.clean_key('caseid')} AS k, midx AS i FROM births"
_E = f"SELECT {_q.clean_key('caseid')} AS k, idx94 AS i FROM birth_extras"
_R = f"SELECT {_q.clean_key('caseid')} AS k FROM respondents"
_V = f"SELECT {_q.clean_key('caseid')} AS k FROM violence_items"

LINKAGE_SUMMARY_SQL = f"""
WITH b AS ({_B}), e AS ({_E}), r AS ({_R}), v AS ({_V}),
ek AS (SELECT k, i, count(*) AS n FROM e GROUP BY ALL),
rk AS (SELECT k, count(*) AS n FROM r GROUP BY ALL)
SELECT 'births_extras' AS link, CAST(count(*) AS BIGINT) AS left_rows,
       CAST(count(ek.n) AS BIGINT) AS matched_rows,
       CAST(count(*) - count(ek.n) AS BIGINT) AS unmatched_rows,
       CAST(sum(coalesce(ek.n, 1)) AS BIGINT) AS output_rows
FROM b LEFT JOIN ek ON b.k = ek.k AND b.i = ek.i
UNION ALL
SELECT 'births_respondents', CAST(count(*) AS BIGINT), CAST(count(rk.n) AS BIGINT),
       CAST(count(*) - count(rk.n) AS BIGINT), CAST(sum(coalesce(rk.n, 1)) AS BIGINT)
FROM b LEFT JOIN rk ON b.k = rk.k
UNION ALL
SELECT 'violence_respondents', CAST(count(*) AS BIGINT), CAST(count(rk.n) AS BIGINT),
       CAST(count(*) - count(rk.n) AS BIGINT), CAST(coalesce(sum(rk.n), 0) AS BIGINT)
FROM v LEFT JOIN rk ON v.k = rk.k
"""

UNMATCHED_BIRTHS_SQL = f"""
SELECT caseid AS raw_caseid, {_q.clean_key('caseid')} AS CASEID, CAST(midx AS INTEGER) AS MIDX
FROM births
WHERE {_q.clean_key('caseid')} NOT IN (SELECT {_q.clean_key('caseid')} FROM respondents)
"""

_VIOL_ITEMS_SQL = ["d101b", "d101c", "d101d", "d101e", "d101f", "d105a", "d105b", "d105c",
                   "d105d", "d105e", "d105f", "d105g", "d105h", "d105i", "d105j"]
VIOLENCE_REPORTED_SQL = "(CASE WHEN " + " OR ".join(
    [f"{_q.text_code('d101a')} IN (1, 2)"] + [f"{c} IN (1, 2)" for c in _VIOL_ITEMS_SQL]
) + " THEN 1 ELSE 0 END)"

UNMATCHED_VIOLENCE_ITEMS_SQL = f"""
SELECT caseid AS raw_caseid, {_q.clean_key('caseid')} AS CASEID,
       {VIOLENCE_REPORTED_SQL} AS reported
FROM violence_items
WHERE {_q.clean_key('caseid')} NOT IN (SELECT {_q.clean_key('caseid')} FROM respondents)
"""

LINK_BIRTHS_RESPONDENTS_SQL = f"""
WITH b AS (SELECT {_q.clean_key('caseid')} AS CASEID, midx, m14, m15 FROM births),
r AS (SELECT {_q.clean_key('caseid')} AS CASEID, v012, v025, v190, v501,
             {_q.text_code('v701')} AS v701, v714, v743a FROM respondents)
SELECT b.CASEID, CAST(midx AS INTEGER) AS MIDX, CAST(m14 AS INTEGER) AS M14,
       CAST(m15 AS INTEGER) AS M15, CAST(v012 AS INTEGER) AS V012,
       CAST(v025 AS INTEGER) AS V025, CAST(v190 AS INTEGER) AS V190,
       CAST(v501 AS INTEGER) AS V501, CAST(v701 AS INTEGER) AS V701,
       CAST(v714 AS INTEGER) AS V714, CAST(v743a AS INTEGER) AS V743A
FROM b LEFT JOIN r ON b.CASEID = r.CASEID
"""
