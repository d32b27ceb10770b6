"""Each pipeline stage must drop exactly the test documents designed to trigger its filter."""

import corpus_pipeline
from axleyard.llm.tables import read_table
from tests.helpers import to_multiset
from tests.llm.corpus import (
    LONG_TEXT,
    insulting,
    junk,
    prose,
    add_conflicting_columns,
    write_corpus,
)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    generators = [insulting, junk, prose, prose, prose] * 60
    rows = [(n, generator(n), "en") for n, generator in enumerate(generators)]
    labels = [
        (n, int(generator is not junk), int(generator is insulting))
        for n, generator in enumerate(generators)
    ]
    passage = prose("benchmark", 20)
    rows += [
        (400, prose(2), None),
        (3, prose(3), "en"),
        (401, f"{prose(401)} {passage}", "xx"),
    ]
    rows += [
        (None, insulting(402)),
        (None, junk(403)),
        (None, prose(404)),
        (405, LONG_TEXT),
    ]
    rows += [(n, None if n % 2 else "") for n in range(500, 506)]
    labels += [(n, 0, 0) for n in range(500, 506)]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels[20:], benchmark=[(1, passage)]
    )
    dropped_ids_by_stage = [
        [*range(0, 300, 5), None],
        [*range(1, 300, 5), None, *range(500, 506)],
        [400, 3],
        [401],
    ]

    docs_df = add_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "rejected row document token_ids"
    )
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        filtered_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert filtered_df.dtypes == docs_df.dtypes and not to_multiset(
            filtered_df
        ) - to_multiset(docs_df)
        assert to_multiset(docs_df.select("doc_id")) - to_multiset(
            filtered_df.select("doc_id")
        ) == to_multiset(zip(dropped_ids)), name
        docs_df = filtered_df
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert to_multiset(
        tokens_df.where("round_trips AND n_tokens > 0").select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
