"""Incremental overlap searches over a stream of statement rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.text import ENGLISH_STOP_WORDS
from ledgerloom.operators.overlap import best_matches
from ledgerloom.operators.searches import comparisons, searched_statements
from ledgerloom.operators.statements import key_sets, prepare_transactions
from ledgerloom.plans.set_joins import PAIR, common_members, overlap_percent, with_sizes
from ledgerloom.plans.staging import materialize
from ledgerloom.sinks.store import Store, Table
from ledgerloom.streaming.runner import start

SEEN_KEYS = Table(
    "key_holders", "set_id bigint, member binary", key=("member", "set_id")
)
SCORES = Table(
    "scores",
    "search_id bigint, file_id bigint, shared_keys bigint, union_keys bigint, "
    "overlap_pct double, is_best boolean",
    key=("search_id", "file_id"),
)


def track_scores(
    statement_rows: DataFrame,
    candidates: DataFrame,
    store_dir: str,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `SCORES` for the searches from `list_candidates`, with all scores starting at zero.

    Each statement's keys are persisted, so the two sides of a match can arrive arbitrarily far
    apart. Each micro-batch looks up only its own keys and adds the new ones to the stored counts.
    """
    all_pairs = comparisons(candidates)
    statements = searched_statements(candidates)

    def process_batch(batch_df: DataFrame) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        batch_keys = materialize(
            key_sets(prepare_transactions(statements, batch_df, stop_words))
        )
        memberships = _lookup_key_sets(batch_keys, store)
        new_keys = memberships.filter("is_fresh")
        store.append(SEEN_KEYS, new_keys)
        search_sets = all_pairs.select(
            "search_id", F.explode(F.array(*PAIR)).alias("set_id")
        )
        affected_searches = search_sets.join(
            new_keys.select("set_id").distinct(), "set_id"
        ).select("search_id")
        affected_pairs = materialize(
            all_pairs.join(affected_searches.distinct(), "search_id")
        )
        counts = affected_pairs.join(
            store.matching(SCORES, affected_pairs), list(SCORES.key)
        )
        _publish_scores(
            store,
            _add_new_keys(counts, affected_pairs.select(*PAIR).distinct(), memberships),
        )

    initial_store = Store(candidates.sparkSession, store_dir)
    if not initial_store.has(SCORES):
        _publish_scores(
            initial_store,
            all_pairs.withColumns({"shared_keys": F.lit(0), "union_keys": F.lit(0)}),
        )
    return start(statement_rows, store_dir, process_batch, interval)


def _lookup_key_sets(batch_keys: DataFrame, store: Store) -> DataFrame:
    """Combine the distinct `batch_keys` with matching stored rows, flagging new ones `is_fresh`.

    The first batch contains the whole backlog and has no stored keys to match against, so it
    skips the lookup and aggregation.
    """
    incoming = batch_keys.withColumn("is_fresh", F.lit(True))
    if not store.has(SEEN_KEYS):
        return incoming
    return materialize(
        incoming.unionByName(
            store.matching(SEEN_KEYS, batch_keys).withColumn("is_fresh", F.lit(False))
        )
        .groupBy("set_id", "member")
        .agg(F.bool_and("is_fresh").alias("is_fresh"))
    )


def _add_new_keys(
    counts: DataFrame, pairs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Update the intersection and union counts with the batch's new keys.

    `memberships` lists every statement containing a batch key, with new rows flagged `is_fresh`.
    """
    newly_shared = (
        common_members(with_sizes(pairs, memberships), memberships)
        .filter(F.col("left.is_fresh") | F.col("right.is_fresh"))
        .groupBy(*PAIR)
        .count()
    )
    shared_delta = F.coalesce("count", F.lit(0))
    deltas = with_sizes(counts, memberships.filter("is_fresh")).join(
        newly_shared, PAIR, "left"
    )
    return deltas.withColumns(
        {
            "shared_keys": F.col("shared_keys") + shared_delta,
            "union_keys": F.col("union_keys")
            + F.col("left_size")
            + F.col("right_size")
            - shared_delta,
        }
    )


def _publish_scores(store: Store, counts: DataFrame) -> None:
    overlap_pct = overlap_percent(F.col("shared_keys"), F.col("union_keys")).alias(
        "overlap_pct"
    )
    columns = [*SCORES.key, "shared_keys", "union_keys", overlap_pct]
    scores = materialize(counts.select(*columns, "file_path"))
    best_paths = best_matches(scores).select("search_id", "best_path")
    is_best = (F.col("file_path") == F.col("best_path")).alias("is_best")
    store.upsert(SCORES, scores.join(best_paths, "search_id").select(*columns, is_best))
    store.commit()
