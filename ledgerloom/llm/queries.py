"""Run each corpus operator with production settings on a directory of the tables in `tables`.

Queries that write output accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. See each operator's docstring for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.chat import digest_conversations, format_conversations
from ledgerloom.llm.content_archive import ContentArchive, build_catalog
from ledgerloom.llm.decontamination import mark_contamination
from ledgerloom.llm.jaccard_join import JaccardJoin
from ledgerloom.llm.mixing import SourceMix, round_robin_weights
from ledgerloom.llm.quality import fit_quality_model
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.tables import HoldOut, read_table
from ledgerloom.llm.token_shards import read_token_shards, write_token_shards
from ledgerloom.llm.top_k import quantize, top_k
from ledgerloom.llm.toxicity import fit_toxicity_model
from ledgerloom.llm.warc import build_page_records, serialize_record, split_records
from ledgerloom.plans.staging import scratch_folder
from ledgerloom.sinks.outputs import write_table

QUALITY_HOLDOUT = HoldOut("quality", folds=4, fold=2)
TOXICITY_HOLDOUT = HoldOut("toxic", folds=3, fold=1)
SCORE_THRESHOLD = 0.7
BENCHMARK_WINDOW_WORDS = 10
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
CORPUS_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
CHAT_TOKENIZER = "byte_bpe_50k.json"


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and its component at 90% Jaccard similarity."""
    docs = read_table(spark, sf_dir, "documents")
    return JaccardJoin(docs, shingle_words=3, min_percent=90).components()


def token_stream(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards and return the summary from `store_tokens`."""
    return store_tokens(read_table(spark, sf_dir, "documents"), output_dir)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a hash of the matched benchmark ids."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return mark_contamination(
        docs.select("doc_id", "text"), items, BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(docs, QUALITY_HOLDOUT.training_labels(spark, sf_dir))
    return _select_predictions(model.score(docs), QUALITY_HOLDOUT)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th embedding by quantized inner product."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=1024)
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(docs, TOXICITY_HOLDOUT.training_labels(spark, sf_dir))
    return _select_predictions(model.score(docs), TOXICITY_HOLDOUT)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed in duplicate 35-word windows, and hash the remainder."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*+|\x20\s++", " "))
    return remove_repeated_passages(docs, window_words=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    allocation = build_production_mix(
        read_table(spark, sf_dir, "documents")
    ).allocation()
    return allocation.select("doc_id", "size", "source_size", "target", sampled_words)


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC records, then rebuild and parse them and return their catalog."""
    archive = ContentArchive(spark, output_dir or scratch_folder(spark))
    archive.store(
        build_page_records(read_table(spark, sf_dir, "pages"), revisit_from_bytes=1000)
    )
    return build_catalog(
        split_records(archive.records().select(serialize_record().alias("record")))
    )


def build_production_mix(docs: DataFrame) -> SourceMix:
    """Build the production mix, with round-robin weights and the input word count as budget."""
    return SourceMix(docs, round_robin_weights(SOURCE_WEIGHTS), MAX_EPOCHS)


def store_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token shards and read back each document's offset, token count and CRC-32."""
    path = output_dir or scratch_folder(docs.sparkSession)
    write_token_shards(docs, path, CORPUS_TOKENIZER, END_OF_DOCUMENT_ID)
    stored = read_token_shards(docs.sparkSession, path, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def store_conversations(turns: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write conversation token ids and masks to Parquet and return digests of the stored data.

    The rendered text is not stored, since it can be decoded losslessly from the token ids.
    """
    path = output_dir or scratch_folder(turns.sparkSession)
    stored = write_table(format_conversations(turns, CHAT_TOKENIZER).drop("text"), path)
    return digest_conversations(stored, CHAT_TOKENIZER)


def _select_predictions(scored: DataFrame, hold_out: HoldOut) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", hold_out.is_held_out().alias("held_out"), "score", predicted
    )
