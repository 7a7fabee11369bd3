"""Ready-made corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattscope.llm import alignment, chat, encoding, fingerprints, language, language_model, overlap, token_files, toxicity
from wattscope.llm.near_duplicates import near_duplicates
from wattscope.llm.samples import part_of
from wattscope.llm.search import search_documents
from wattscope.llm.shards import shard_documents
from wattscope.llm.tables import stored, table
from wattscope.llm.urls import judge_urls
from wattscope.session import new_run_dir


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal texts each document belongs to, by four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=4)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = overlap.benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return overlap.contaminated(found).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def encoding_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests show that ids and texts are the expected ones."""
    definition = encoding.vocabulary(tokenizer_dir)
    return encoding.encode_texts(table(spark, tables_dir, "documents"), definition, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to sequence files and list each document as read back."""
    definition = encoding.vocabulary(tokenizer_dir, token_files.BYTE_VOCABULARY)
    files = token_files.write_token_files(table(spark, tables_dir, "documents"), new_run_dir(spark, "token-ids"), definition)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, show how fingerprints follow a half-replaced text, and find near documents.

    Every document whose id is divisible by 20 is looked up among all; the others have NULL near_docs.
    """
    followed = stored(fingerprints.follow_edits(table(spark, tables_dir, "documents")), "followed-edits")
    asked = F.coalesce(F.col("doc_id") % 20 == 0, F.lit(False))
    return fingerprints.near_documents(followed, asked).unionByName(followed.filter(~asked), allowMissingColumns=True)


def even_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents into shards of near equal bytes, for loaders that read one shard each."""
    dealt = shard_documents(table(spark, tables_dir, "documents"), shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the url of every page."""
    return judge_urls(table(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, learning from four fifths of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    aside = part_of("doc_id", 5) == 0
    index = toxicity.index_examples(docs, labels.filter(~aside).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", aside.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the documents."""
    docs = table(spark, tables_dir, "documents")
    aside = part_of("doc_id", 4) == 2
    model = language.fit_languages(docs, docs.filter(~aside).select("doc_id", F.col("lang").alias("label")))
    return language.identify_languages(docs, model).select("doc_id", aside.alias("held_out"), "lang_pred", "score")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    aside = part_of("doc_id", 5) == 1
    scored = language_model.score_texts(docs, docs.filter(~aside))
    return scored.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How far byte pairs and word pieces cut each document alike, and how usual its token pairs are."""
    bytes_of = encoding.vocabulary(tokenizer_dir, token_files.BYTE_VOCABULARY)
    return alignment.align_tokenizers(table(spark, tables_dir, "documents"), bytes_of, alignment.piece_model(tokenizer_dir)).documents()


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) for training and read them back, as digests."""
    chats = chat.format_chats(turns.withColumn("parts", chat.text_part("text")))
    read = chats.select("conv_id", chat.formatted().alias("formatted"), chat.learned_text().alias("learned")).withColumn("turns", chat.read_turns("formatted"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
