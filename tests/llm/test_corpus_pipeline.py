from collections import Counter

import corpus_pipeline
from auditsift.llm.inputs import SCHEMAS
from auditsift.llm.token_files import read_token_ids
from auditsift.workspace import save
from tests.llm.corpus import (
    collect_without_conflicting_columns,
    make_unique_text,
    table,
)


def write_benchmark(spark, data_dir, items):
    spark.createDataFrame(items, SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = make_unique_text(20, "question")
    write_benchmark(spark, tmp_path, [(1, question)])
    texts = {
        1: (make_unique_text(100, 1), "a"),
        2: (make_unique_text(100, 1) + " again", "a"),
        3: ("too short", "a"),
        4: (None, None),
        5: ("", "b"),
        6: (f"{make_unique_text(80, 6)} {question}", "a"),
        7: (make_unique_text(100, 7), None),
        8: (make_unique_text(30_000, 8), "a"),
    }
    rows = [
        (doc_id, text, None, source, None) for doc_id, (text, source) in texts.items()
    ]
    docs = table(spark, rows + rows[6:7], SCHEMAS["documents"])
    rows_by_stage = {}

    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = save(stage_fn(spark, docs, str(tmp_path)))
        rows_by_stage[name] = collect_without_conflicting_columns(docs)
    index = (
        corpus_pipeline.write_tokens(spark, docs, str(tmp_path))
        .orderBy("start")
        .collect()
    )

    ids_by_stage = {
        name: sorted(row[0] for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality"] == [1, 2, 6, 7, 7, 8]
    assert ids_by_stage["near_duplicates"] == [1, 6, 7, 8]
    assert ids_by_stage["decontamination"] == [1, 7, 8]
    assert Counter(
        row[3] for row in rows_by_stage["mixing"] for _ in row[1].split()
    ) == {"a": 29_900, None: 300}
    assert [row.doc_id for row in index] == ids_by_stage["mixing"]


def test_run_writes_token_files(spark, tables, tmp_path):
    index = corpus_pipeline.run(spark, f"{tables}/sf0.001", str(tmp_path)).collect()

    assert len(index) == read_token_ids(spark, str(tmp_path)).count() > 100


def test_run_on_empty_tables(spark, tmp_path):
    write_benchmark(spark, tmp_path, [])
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
