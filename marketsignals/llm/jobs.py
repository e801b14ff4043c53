"""The operators of this package applied to the tables of a data folder.

Each job reads whole tables and returns one row per document, page or conversation. Digests stand for
texts, so that results stay small and two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.llm import byte_bpe, chat_trees, line_crf, secret_scan
from marketsignals.llm.decontaminate import find_leaks
from marketsignals.llm.line_rules import clean_lines
from marketsignals.llm.sharding import shard_documents
from marketsignals.llm.simhash import near_duplicates
from marketsignals.llm.suffix_dedup import drop_seen_strings
from marketsignals.llm.token_alignment import align_tokenizers
from marketsignals.llm.url_filter import default_rules, filter_urls, listed, sites
from marketsignals.llm.vector_codes import compress_vectors
from marketsignals.llm.window_dedup import drop_repeated_passages
from marketsignals.session import settled

SHARDS = 24

#: Sites whose verdict is fixed, whatever the words in their urls.
SITE_RULES = sites("allow", "com/", "www.example.com/en/") + sites("block", "example.com/en/", "net/es/", "net/fr/")


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether it is kept after its bad lines are gone."""
    found = read(spark, sf_dir, "documents").select("doc_id", clean_lines(F.col("text")).alias("found"))
    return found.select("doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.n_repeat_words",
                        "found.base_failed", "found.kept", "found.n_lines", "found.n_lines_removed", "found.lost")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the site rule that decided."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages, listed(spark, SITE_RULES + default_rules())).select("page_id", "host", "path", "rule", "verdict")


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    to_ids, to_bytes = byte_bpe.codec(spark, byte_bpe.rank_file(tokenizer_dir))
    ids = read(spark, sf_dir, "documents").select("doc_id", to_ids("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2(to_bytes("ids"), 256).alias("decoded_sha256"))


def unseen_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the byte strings that occurred earlier."""
    return drop_seen_strings(read(spark, sf_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", F.col("cut.n_symbols").alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def is_held_out(id_col: str = "doc_id"):
    """A quarter of the documents, by a checksum of their id, never serves to fit a model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def train_on_labels(spark: SparkSession, sf_dir: str) -> line_crf.LineField:
    labels = read(spark, sf_dir, "labels").where(~is_held_out())
    return line_crf.train(read(spark, sf_dir, "documents"), labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document, by a model fitted to labelled ones."""
    field = train_on_labels(spark, sf_dir)
    return read(spark, sf_dir, "documents").select("doc_id", is_held_out().alias("held_out"), line_crf.quality(F.col("text"), field).alias("score")) \
        .withColumn("predicted", F.when(F.col("score") >= line_crf.GOOD, 1).otherwise(0))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard for each document, such that equal texts share one and all hold about as many bytes."""
    return shard_documents(read(spark, sf_dir, "documents"), SHARDS) \
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and give digests of their turns and of the text to learn."""
    made = chat_trees.format_branches(chat_trees.reply_chains(conversations))
    turns = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return made.select(F.col("tree").alias("conv_id"), "formatted", chat_trees.read_turns(F.col("formatted")).alias("turns"),
                       chat_trees.read_learned(F.col("formatted"), F.col("learned")).alias("loss")) \
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def unique_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    words = F.regexp_replace(F.regexp_replace(F.col("cut.kept").cast("string"), r"[\x20\x09-\x0D]+", " "), r"^ | \z", "")
    return drop_repeated_passages(read(spark, sf_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", F.col("cut.n_symbols").alias("n_words"), "cut.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    return near_duplicates(read(spark, sf_dir, "documents")) \
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of test items in documents, with their scores."""
    return find_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: how many each rule finds, and all spans, with those that only the trained network finds."""
    docs = read(spark, sf_dir, "documents")
    spans = secret_scan.find_secrets(F.col("text"), secret_scan.train(docs))

    def joined(some):
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_rule = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNED)
    counts = (F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.RULES)
    return docs.select("doc_id", spans.alias("spans")).select("doc_id", *counts, F.sha2(joined(by_rule), 256).alias("base_sha256"), joined("spans").alias("spans"))


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens correspond between two tokenizers, and how common their id pairs are in the corpus."""
    return align_tokenizers(read(spark, sf_dir, "documents"), tokenizer_dir) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with what they lose for each vector and for each label."""
    coded, books = compress_vectors(read(spark, sf_dir, "embeddings"), keep=("label",))
    coded = settled(coded)
    lost = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(lost, F.col("label").eqNullSafe(F.col("_label"))) \
        .select("vec_id", "code", "error", "label_error", F.sha2(F.lit(books.text()), 256).alias("codebooks_sha256"))
