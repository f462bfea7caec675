"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All but the last return documents with the input columns preserved. Empty input produces
empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import queries
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.jaccard_join import JaccardJoin
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.toxicity import fit_toxicity_model
from ledgerloom.plans.staging import scratch_folder
from ledgerloom.sinks.outputs import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null texts, empty texts and duplicate rows are kept."""
    model = fit_toxicity_model(
        docs, queries.TOXICITY_HOLDOUT.training_labels(spark, sf_dir)
    )
    return model.drop_toxic(docs, queries.SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents clustered at 80% Jaccard similarity on 5-word shingles.

    Keeps the row with the lowest id in each cluster, nulls last. Texts without words are not
    clustered and are all kept.
    """
    return JaccardJoin(docs, shingle_words=5, min_percent=80).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. Ids are preserved."""
    return queries.build_production_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows to token shards and return them as read back. Null text counts as empty."""
    return queries.store_tokens(docs, output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each output is written to `<output_dir>/<stage>` as Parquet and read back. Token shards go to
    `<output_dir>/shards`. `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    base_dir = output_dir or scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    *doc_stages, (last_name, last_stage) = STAGES
    for name, stage in doc_stages:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return write_table(
        last_stage(spark, docs, sf_dir, f"{base_dir}/shards"), f"{base_dir}/{last_name}"
    )
