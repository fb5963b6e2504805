"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import pyarrow.parquet as pq

import corpus_pipeline
from hotleg.llm.jobs import load_multilingual_vocabulary
from hotleg.llm.tokens import decode
from tests.llm.corpus import make_random_text, with_conflicting_columns

BENCHMARK_ITEM = make_random_text(77, 25)


def write_corpus(spark, data_dir, rows):
    schema = "doc_id bigint, text string, lang string"
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, schema))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.columns


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {i: make_random_text(i, 150) for i in range(20)} | {
        None: make_random_text(50, 9_000)
    }
    dropped_by_stage = {
        "language_id": {30: None, 31: "", 32: "1 2 3"},
        "exact_dedup": {40: clean_texts[1].replace(" ", "\n")},
        "near_dedup": {50: clean_texts[2].replace("k", "K")},
        "decontamination": {60: f"{make_random_text(60, 90)} {BENCHMARK_ITEM}"},
    }
    texts = clean_texts | {
        doc_id: text
        for dropped in dropped_by_stage.values()
        for doc_id, text in dropped.items()
    }
    rows = [(doc_id, text, "xx") for doc_id, text in texts.items()] + [
        (3, clean_texts[3], None)
    ]
    columns = write_corpus(spark, tmp_path, rows)

    tokens_df = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    remaining_ids = set(texts)
    for stage, dropped in dropped_by_stage.items():
        remaining_ids -= set(dropped)
        stage_output = pq.read_table(tmp_path / "out" / stage)
        assert (stage_output.column_names, set(stage_output["doc_id"].to_pylist())) == (
            columns,
            remaining_ids,
        )
    decoded = decode(tokens_df, load_multilingual_vocabulary()).collect()
    assert len(decoded) == len(clean_texts)
    assert {row.doc_id: row.decoded.decode() for row in decoded} == clean_texts


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
