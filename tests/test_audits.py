"""Key audits, link summaries and label jobs against their equivalent SQL."""

import pytest

from casewise.plans import audits, labels
from conftest import assert_same_rows

CASES = [
    (audits.caseid_normalization_map, audits.CASEID_NORMALIZATION_MAP_SQL),
    (audits.caseid_census, audits.CASEID_CENSUS_SQL),
    (audits.duplicate_keys_report, audits.DUPLICATE_KEYS_REPORT_SQL),
    (audits.module_row_counts, audits.MODULE_ROW_COUNTS_SQL),
    (audits.linkage_summary, audits.LINKAGE_SUMMARY_SQL),
    (audits.unmatched_births, audits.UNMATCHED_BIRTHS_SQL),
    (audits.unmatched_violence_items, audits.UNMATCHED_VIOLENCE_ITEMS_SQL),
    (audits.link_births_respondents, audits.LINK_BIRTHS_RESPONDENTS_SQL),
    (labels.pregnancy_risk_label, labels.PREGNANCY_RISK_LABEL_SQL),
    (labels.label_rule_breakdown, labels.LABEL_RULE_BREAKDOWN_SQL),
    (labels.violence_item_counts, labels.VIOLENCE_ITEM_COUNTS_SQL),
    (labels.feature_columns, labels.FEATURE_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_census_counts_add_up(spark, mid_dir):
    from pyspark.sql import functions as F
    census = audits.caseid_census(spark, mid_dir)
    counts = audits.module_row_counts(spark, mid_dir)
    totals = census.agg(*[F.sum(c).alias(c) for c in
                          ("births_rows", "extras_rows", "respondent_rows", "violence_rows")]
                        ).first()
    n = {r.module: r.n_rows for r in counts.collect()}
    assert totals.births_rows == n["births"]
    assert totals.extras_rows == n["birth_extras"]
    assert totals.respondent_rows == n["respondents"]
    assert totals.violence_rows == n["violence_items"]


def test_prevalence_matches_equivalent_sql(spark, odd_dir):
    assert_same_rows(labels.prevalence_by_area_and_wealth(spark, odd_dir),
                     labels.PREVALENCE_BY_AREA_AND_WEALTH_SQL, odd_dir)


def test_births_are_counted_in_the_area_of_their_mother(spark, tmp_path):
    # Made-up modules: an urban mother with two births, a rural one and an unknown one.
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    write("births", [("a", 1, 2, 21), ("a", 2, 8, 21), ("b", 1, 8, 11), ("c", 1, 8, 21)],
          "caseid string, midx int, m14 int, m15 int")
    write("birth_extras", [("a", 1)], "caseid string, idx94 int")
    write("respondents", [("a", 1, 3), ("b", 2, 3)], "caseid string, v025 int, v190 int")
    write("violence_items", [("a", 1)], "caseid string, d101a int")
    got = {(r.area, r.wealth_quintile, r.n_rows, r.positives)
           for r in labels.prevalence_by_area_and_wealth(spark, str(tmp_path)).collect()
           if r.study == "pregnancy_risk"}
    assert got == {(1, 3, 2, 1), (2, 3, 1, 1), (0, 0, 1, 0)}
