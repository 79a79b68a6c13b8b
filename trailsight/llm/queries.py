"""One job per document operator over the tables of a data folder, each returning a digest row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsight.llm import alignment, decontaminate, hard_negatives, language, language_model, line_dedup, near_duplicates, packing, quality, repeats, token_files, toxicity, warc
from trailsight.llm.columns import id_remainder
from trailsight.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages of 13 words or more, from which items, and how much of the text they are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    marked, name = decontaminate.match_benchmark(docs, table(spark, data_dir, "benchmark"))
    found = F.col(name)
    items = F.array_sort(F.array_distinct(found["matches"]["item_id"]))
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), decontaminate.words_hit(found["matches"]).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(found).alias("contaminated"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document ten or more documents share, and the hash of the text that remains."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that tell prose from junk, and whether the document stays under its language's and source's limits."""
    return quality.judge_quality(table(spark, data_dir, "documents")).drop("n_lines")


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the ids is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the ids is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull() & ~held_out)
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 1,024-token sequences, similar documents close together."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under an n-gram model; a seventh of the ids is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = language_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest and type of each record."""
    archives = warc.write_archives(table(spark, data_dir, "pages"), run_dir(spark, "archives"))
    records = warc.read_archives(spark, archives, payloads=False)
    return records.select(warc.page_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_number(F.col("refers_to")).alias("refers_to"), "error")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 bytes or more of earlier ones, and the hash of the rest."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact or near copies of each other, and the one of each group to keep."""
    return near_duplicates.group_near_duplicates(table(spark, data_dir, "documents"))


def documents_in_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to flat token files and read back: the place, length and checksum of each one's tokens."""
    vocabulary, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), run_dir(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, vocabulary, end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def hard_negatives_of_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of the labels is moved on by one, as if mislabelled."""
    vectors = table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, label=label)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, with the hash of the groups that both agree on."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_tokenizers(table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
