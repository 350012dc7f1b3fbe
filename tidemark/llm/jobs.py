"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    alignment,
    encoding,
    exact_copies,
    language_model,
    mixing,
    near_copies,
    page_text,
    repeated_lines,
    secret_scan,
    source_terms,
    toxicity,
    vectors,
)
from tidemark.sources.tables import materialize, new_run_dir, read_table

#: Texts that score at least this much count as toxic.
TOXIC_FROM = 0.7


def id_part(doc_id: str, parts: int) -> Column:
    """A fixed share of documents by id: the checksum of the id's digits modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of each other up to white space, and which of each group stays."""
    return exact_copies.copy_groups(read_table(spark, folder, "documents")).drop("row_key")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of several lines that an earlier document, or the same one, holds already."""
    return repeated_lines.without_repeats(read_table(spark, folder, "documents"))


def near_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label grouped by chains of pairs with a cosine of at least 0.93."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by chains of near copies: at least 85% of their three-word shingles in common."""
    return near_copies.NearCopies(words=3, percent=85).classes(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    return mix(read_table(spark, folder, "documents")).taken()


def mix(docs: DataFrame) -> mixing.Mix:
    """The mix by source weight: one and a half times all words, at most two epochs of any source."""
    return mixing.Mix(docs, mixing.weights_by_name, share=1.5, max_epochs=2)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier learned from labelled documents, a third of which is held out to measure it."""
    return toxicity.train(docs, labels.where(id_part("doc_id", 3) != 1))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, with a flag for those held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", (id_part("doc_id", 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model that has not seen every seventh of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (id_part("doc_id", 7) == 2).alias("held_out"))
    model = language_model.LanguageModel(docs.where("held_out is null or not held_out"))
    scored = model.scores(docs).withColumn("train_tokens", F.lit(model.totals.words).cast("long"))
    return scored.select(
        "doc_id", (id_part("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page, without menus, adverts and other furniture."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", page_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def word_encoding() -> encoding.Encoding:
    """The lower-casing tokenizer in the folder that TOKENIZER_DIR names."""
    return encoding.Encoding(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the text decoded from them."""
    words = word_encoding()
    ids = read_table(spark, folder, "documents").select("doc_id", words.encoded(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        encoding.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode(words.decoded(F.col("ids")), "UTF-8"), 256).alias("decoded_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in the words they use, and the 50 most typical words of each source."""
    return source_terms.SourceTerms(read_table(spark, folder, "documents"), min_docs=30).report(top=50)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the sentence-piece tokenizer in TOKENIZER_DIR line up in each document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = alignment.TokenAlignment(*files).aligned(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counts = [F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", F.col("n_groups").alias("n_links")]
    stored = materialize(rows.select("doc_id", *counts, digest, "links"), "aligned")
    return alignment.with_counts(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, by a scan that starts a new ledger."""
    ledger = secret_scan.Ledger(spark, new_run_dir(spark, "secrets"))
    found = ledger.scan(read_table(spark, folder, "documents"), key="doc_id")
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    of_kind = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(F.filter("found", lambda f: f["kind"].isin(kinds))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: ``docs`` without those that the classifier calls toxic."""
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: one document of each group of copies."""
    return exact_copies.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: one document of each chain of near copies, by five-word shingles and 80% similarity."""
    return near_copies.NearCopies().without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: documents repeated or left out so that sources have their weights."""
    return mix(docs).mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: each document's token ids (four little-endian bytes each) and their number, without the text."""
    encoded = docs.withColumn("ids", word_encoding().encoded(F.col("text"))).drop("text")
    return encoded.withColumn("n_tokens", encoding.token_count(F.col("ids")))
