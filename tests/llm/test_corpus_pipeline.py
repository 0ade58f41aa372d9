import random

import corpus_pipeline
from dialhouse.session import materialize
from tests.llm.corpus import sorted_rows, prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_snapshot(spark, snapshot_dir, rows, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "made up", None if text is None else len(text))
        for doc_id, text in rows
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{snapshot_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{snapshot_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{snapshot_dir}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    clean = [(n, "\n".join(prose(rng, 30) for _ in range(4))) for n in range(30)]
    # Synthetic low-quality documents.
    low_quality = [
        (n, prose(rng, 60).upper().replace(" ", "$$$ ")) for n in range(30, 60)
    ]
    long_text = prose(rng, 30_000)
    question = prose(rng, 20)
    suffix = prose(rng, 40)
    cases = [
        (100, clean[0][1]),
        (101, f"{clean[1][1]}\n{suffix}"),
        (102, long_text),
        (103, f"{long_text} more"),
    ]
    cases += [
        (104, f"{prose(rng, 40)} {question}"),
        clean[2],
        (None, prose(rng, 40)),
        (105, None),
        (106, ""),
    ]
    labels = [(n, int(n < 30)) for n in range(60)] + [(105, 1), (106, 1)]
    write_snapshot(
        spark, tmp_path, clean + low_quality + cases, labels, [(1, question)]
    )

    docs = with_conflicting_columns(
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        "score",
        "n_lines",
        "spans",
        "row",
    )
    columns, ids, dropped = (
        docs.columns,
        [doc_id for doc_id, _ in clean + low_quality + cases],
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        previous_ids, ids = ids, [row.doc_id for row in docs.collect()]
        dropped.append(
            {
                doc_id
                for doc_id in previous_ids
                if previous_ids.count(doc_id) > ids.count(doc_id)
            }
        )
    assert dropped == [set(range(30, 60)), {100}, {2, 103, 106}, {104}]
    assert docs.filter("doc_id = 101").select("text", "n_chars", "score").collect() == [
        (suffix, len(suffix), "mine")
    ]
    tokenized_rows = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    has_tokens = [(row.doc_id, row.n_tokens > 0) for row in tokenized_rows]
    assert sorted_rows(has_tokens) == sorted_rows(
        (doc_id, doc_id != 105) for doc_id in ids
    )


def test_empty_snapshot_returns_no_rows(spark, tmp_path):
    write_snapshot(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
