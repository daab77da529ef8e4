"""Queries that run each operator with its production settings on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from amberline.llm import (
    chat_format,
    decontamination,
    language_model,
    licenses,
    line_dedup,
    mixing,
    quality,
    simhash,
)
from amberline.llm.main_text.extraction import extract_main_text
from amberline.llm.suffix_dedup import remove_repeats
from amberline.llm.tables import read_corpus_table

# Standard mix: round-robin source weights, a budget of 1.5 times the corpus, and at most two passes per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matching item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn."""
    return chat_format.build_training_examples(
        read_corpus_table(spark, data_dir, "conversations")
    )


def audit_chat_examples(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the examples back, and return counts and digests per conversation.

    Turns are parsed from the example containing the full conversation. The trained text is the text selected by the
    loss masks, concatenated in order.
    """
    template = chat_format.ChatTemplate()
    examples = chat_format.build_training_examples(
        turns, template, keep_unanswered=True
    )
    parsed = examples.withColumn(
        "turns", when(col("is_whole"), template.read_turns(col("text")))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    replies = collect_list(
        struct("n_turns", chat_format.extract_trained_text(template).alias("reply"))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(replies)["reply"], "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    loss_cols = length("trained").cast("long").alias("loss_chars"), sha2(
        "trained", 256
    ).alias("loss_sha256")
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_examples"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    verdicts = quality.evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate earlier text, with a digest of the remaining bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes as a comma-separated string, with the matches as JSON."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("license_matches").cast("long").alias("n_matches"),
        array_max("license_matches.dice").alias("best_dice"),
        to_json("license_matches").alias("matches"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    scores = language_model.score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out
    ).scores
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen chunks of lines removed, along with removal counts."""
    cleaned = line_dedup.remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "text", "n_chunks", "n_removed_chunks", "n_removed_lines"
    )


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of ``docs`` using the standard weights, budget and pass limit."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MIX_MAX_PASSES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, along with its source's target."""
    usage = plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")
