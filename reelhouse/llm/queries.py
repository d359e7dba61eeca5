"""Registered jobs over text corpora: each is a function of ``(spark, source_dir)``.

``source_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as Parquet.  Jobs run over whole tables and add digests, so
that results can be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.alignment import align_tokens, rate_links
from reelhouse.llm.chat import fold_events, format_conversations, read_loss_text, read_turns
from reelhouse.llm.decontamination import find_benchmark_passages
from reelhouse.llm.html_text import extract_main_text
from reelhouse.llm.language import identify_language, train_language_model
from reelhouse.llm.line_dedup import drop_shared_lines
from reelhouse.llm.near_dups import near_duplicates
from reelhouse.llm.packing import pack
from reelhouse.llm.phrases import mine_phrases
from reelhouse.llm.quality import measure_quality, train_line_model
from reelhouse.llm.secret_scan import find_secrets
from reelhouse.llm.toxicity import score_toxicity, train_toxicity_model
from reelhouse.llm.url_filter import filter_urls
from reelhouse.session import input_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(source_dir, name))


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def formatted_chat_digests(events: DataFrame) -> DataFrame:
    """Format a log of chat events and digest what can be read back from the output.

    Per conversation: the formatted text and its length, the number of turns, a
    SHA-256 of all roles and texts, and length and SHA-256 of the text that
    counts for the loss.
    """
    turns = format_conversations(fold_events(events)).withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.withColumn("learned", read_loss_text(F.col("formatted"), F.col("loss_spans"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that the benchmark holds, and of which items."""
    found = find_benchmark_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it represents it."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def packed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The padded training batch of every piece of every document."""
    return pack(_table(spark, source_dir, "documents"))


def line_dedup_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share: line counts and a SHA-256 of what stays."""
    return drop_shared_lines(_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures of each document and whether enough of it is content."""
    docs = _table(spark, source_dir, "documents")
    return measure_quality(docs, train_line_model(docs, _table(spark, source_dir, "labels")))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document; a quarter of them, marked as held out, is not learned from."""
    docs = _table(spark, source_dir, "documents")
    found = identify_language(docs, train_language_model(docs.where(_fold(4) != 2)))
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(_table(spark, source_dir, "pages"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of each document; a third of them, marked as held out, is not learned from."""
    docs = _table(spark, source_dir, "documents")
    model = train_toxicity_model(docs, _table(spark, source_dir, "labels").where(_fold(3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its characters."""
    return filter_urls(_table(spark, source_dir, "pages"), URL_RULES)


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary correspond in each document.

    A link's count is the number of documents that link the same two token ids.
    """
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = align_tokens(_table(spark, source_dir, "documents")).withColumn("groups_sha256", digest).drop("groups")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return rate_links(aligned).select(columns)


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts and a SHA-256 of what fixed patterns find, and the places of all findings."""
    found = find_secrets(_table(spark, source_dir, "documents"))

    def written(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = written(F.filter("secrets", lambda s: s["kind"] != "model"))
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(by_pattern.cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
