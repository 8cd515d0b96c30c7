"""The corpus pipeline and long inputs of its operators, on made-up texts."""

import random
import time

import pytest

import corpus_pipeline
from casewise.llm import chat_format, decontaminate, line_dedup, packing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(f"word{rng.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """40 clean texts, 20 toxic ones by made-up words, copies, a benchmark passage, odd texts."""
    rng = random.Random(7)
    texts = {i: prose(rng, 80) for i in range(40)}
    texts |= {100 + i: prose(rng, 30) + " vile scum idiots " * 6 for i in range(20)}
    item = prose(rng, 20)
    near = texts[5].split()
    near[40] = "changed"
    texts |= {200: texts[3], 201: " ".join(near), 202: f"{prose(rng, 30)} {item} {prose(rng, 30)}",
              203: None, 204: "", 205: f"A shared footer line\n{prose(rng, 60)}",
              206: f"{prose(rng, 60)}\na shared footer line "}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()],
                          COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(100 <= i < 120)) for i in texts], "doc_id long, quality int, "
                          "toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "word7")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = {100 + i for i in range(20)}
    for (name, stage), lost in zip(corpus_pipeline.STAGES[:-1], [gone, {200}, {201}, {202}]):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, tables)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
        assert before - {r.doc_id for r in docs.select("doc_id").collect()} == lost, name
    rows = {r.doc_id: r for r in docs.collect()}
    assert "footer" in rows[205].text and "footer" not in rows[206].text
    assert all(r.n_chars == len(r.text or "") for r in rows.values())


def test_the_pipeline_packs_all_that_is_kept(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in packed.select("doc_id").collect()}
    assert kept == {*range(40), 203, 204, 205, 206}


def test_a_very_long_run_of_white_space_is_packed(spark):
    docs = spark.createDataFrame([(1, " " * 1_500_000 + "end"), (2, "x")], "doc_id long, text string")
    rows = packing.pack_documents(docs, packing.corpus_tokenizer()).collect()
    for doc in (1, 2):
        pieces = [r for r in rows if r.doc_id == doc]
        assert sum(r.length for r in pieces) == pieces[0].doc_tokens


def seconds(work):
    start = time.monotonic()
    work()
    return time.monotonic() - start


def test_time_grows_in_proportion_to_lines_items_and_events(spark):
    rng = random.Random(1)

    def lines(n):
        text = "\n".join(f"line number {i} of many" for i in range(n))
        docs = spark.createDataFrame([(1, "line number 3 of many"), (2, text)], "doc_id long, text string")
        assert line_dedup.drop_repeated_lines(docs).where("doc_id = 2").first().n_dropped == 1

    def items(n):
        item = prose(rng, n)
        docs = spark.createDataFrame([(1, item)], "doc_id long, text string")
        bench = spark.createDataFrame([(1, item)], "item_id long, text string")
        assert decontaminate.find_leaks(docs, bench).first().n_equal == n

    def events(n):
        log = spark.createDataFrame([(1, 1, i, "delta", "user", "x") for i in range(n)],
                                    "conv_id long, message int, seq int, kind string, role string, "
                                    "text string")
        assert len(chat_format.fold_events(log).first().text) == n

    for work, n in ((lines, 20_000), (items, 1600), (events, 8000)):
        work(n // 8)
        # Four times the input takes sixteen times as long where work is repeated for each part.
        assert seconds(lambda: work(4 * n)) < 8 * seconds(lambda: work(n)) + 2, work.__name__
