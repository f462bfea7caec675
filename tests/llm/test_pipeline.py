"""End-to-end pipeline tests on a synthetic corpus with known records for each stage to drop."""

import random

import corpus_pipeline
from ledgerloom.plans.staging import local_table
from tests.llm.corpora import documents, sorted_rows, edge_case_documents, random_words


def write_corpus(spark, folder, docs=(), labels=(), items=()):
    tables = {
        "documents": documents(spark, docs, ", source string"),
        "labels": local_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": local_table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return tables["documents"].columns


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    texts = [random_words(rng, 120) for _ in range(200)]
    toxic_ids = range(20)
    duplicate_ids = range(21, 25)
    contaminated_id = 30
    for i in toxic_ids:
        texts[i] += rng.sample(["idiot", "scum", "loser", "pathetic", "moron"], 4)
    for i in duplicate_ids:
        texts[i] = texts[20] + random_words(rng, i - 21)
    rows = [(i, " ".join(words), f"s{i % 4}") for i, words in enumerate(texts)]
    rows += [(*row, None) for row in edge_case_documents()]
    labels = [(i, int(i in toxic_ids)) for i in range(0, 200, 2)] + [(None, None)]
    columns = write_corpus(
        spark, tmp_path, rows, labels, [(1, " ".join(texts[contaminated_id][50:65]))]
    )

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_stage_ids(stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.columns == columns
        return sorted_rows(stage_df.select("doc_id"))

    expected = [row[:1] for row in rows]
    all_duplicate_ids = [*duplicate_ids, None, -4, -6, -9]
    dropped = {
        "toxicity": toxic_ids,
        "near_duplicates": all_duplicate_ids,
        "decontamination": [contaminated_id],
    }
    for stage, ids in dropped.items():
        for doc_id in ids:
            expected.remove((doc_id,))
        assert read_stage_ids(stage) == sorted_rows(expected)
    mixed_ids = read_stage_ids("mixing")
    assert set(mixed_ids) <= set(expected)
    assert len(mixed_ids) > len(set(mixed_ids))
    assert sorted_rows(tokens_df.select("doc_id")) == mixed_ids


def test_handles_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
