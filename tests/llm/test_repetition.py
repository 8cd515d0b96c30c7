"""Periodic stretches of words against a search through all periods, on made-up texts."""

import random

from casewise.llm.repetition import collapse_repetition, find_runs, repetition_report

ODD = {1: None, 2: "", 3: " \n\t", 4: "one two", 5: "ha " * 50, 6: "a b c " * 11 + "end",
       7: "x y\n" * 3 + "tail " + "1 2 3 4 5 6 7 " * 2, 8: "no no " * 5}


def runs_by_period(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        end = period
        while end < len(words):
            start = end - period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            end += 1
    return sorted((*place, period) for place, period in found.items())


def test_runs_equal_a_search_through_all_periods():
    rng = random.Random(4)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randrange(80))]
        if rng.random() < .6 and len(words) > 10:
            period = rng.randrange(1, 12)
            for i in range(rng.randrange(period, 20), len(words) - rng.randrange(5)):
                words[i] = words[i - period]
        assert find_runs(words) == runs_by_period(words)


def test_a_long_text_of_one_word_and_a_long_period_are_one_run_each():
    assert find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([b"%d" % (i % 40_000) for i in range(100_000)]) == [(0, 100_000, 40_000)]


def test_each_document_keeps_the_first_period_of_its_runs(spark):
    docs = spark.createDataFrame([(k, t, "own") for k, t in ODD.items()] + [(8, ODD[8], "own")],
                                 "doc_id long, text string, runs string")
    rows = collapse_repetition(docs).collect()
    assert len(rows) == len(ODD) + 1
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    for k, text in ODD.items():
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = runs_by_period(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert got[k] == (runs, " ".join(w for i, w in enumerate(words) if i not in dropped))
    assert got[5] == ([(0, 50, 1)], "ha") and got[8][0] == []


def test_the_report_names_the_longest_run(spark):
    text = "a b " * 8 + "c " * 16 + "d"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in repetition_report(docs).collect()}
    assert rows == {1: (2, 0, 16, 2, 8000), 2: (0, None, None, None, None)}
    assert repetition_report(docs.limit(0)).count() == 0
