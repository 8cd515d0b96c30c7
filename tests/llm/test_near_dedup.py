"""Links of near duplicates in blocks and rounds, against plain versions, on made-up data."""

import random

import pytest

from casewise.llm import near_dedup
from casewise.llm.groups import connected_groups


def groups_by_search(links):
    around = {}
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(around):
        waiting = [start]
        while waiting:
            x = waiting.pop()
            if x not in found:
                found[x] = start
                waiting += around[x]
    return found


@pytest.mark.parametrize("in_a_task", [1 << 20, 0])
def test_groups_are_those_of_a_search(spark, in_a_task):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 90), (100, 90)]
    links += [(500 + rng.randrange(60), 500 + rng.randrange(60)) for _ in range(45)]
    rng.shuffle(links)
    got = connected_groups(spark.createDataFrame(links, "a long, b long").repartition(5), in_a_task)
    want = {x: g for x, g in groups_by_search(links).items() if any(
        x in link and link[0] != link[1] for link in links)}
    assert {r.id: r.component for r in got.collect()} == want
    none = spark.createDataFrame([], "a long, b long")
    assert connected_groups(none, in_a_task).count() == 0


@pytest.mark.parametrize("block", [1024, 7])
def test_a_large_group_just_below_and_above_the_limit(spark, monkeypatch, block):
    # Made-up copies of one text; each replaces another stretch of up to a quarter of it.
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(near_dedup, "PAIRS_AT_ONCE", 50)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    sets = []
    for doc in range(90):
        n, at = rng.randrange(4, 26), rng.randrange(95)
        words = base[:at] + [f"n{doc}-{i}" for i in range(n)] + base[at + n:]
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
        base_text = " ".join(words)
        sets[-1] = (base_text, sets[-1])
    links = [(a, b) for a in range(90) for b in range(a) if 100 * len(sets[a][1] & sets[b][1])
             >= 75 * len(sets[a][1] | sets[b][1])]
    want = groups_by_search(links)
    assert 3 < len({want.get(i, i) for i in range(90)}) < 60
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(sets)], "doc_id long, text string")
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: want.get(i, i) for i in range(90)}
