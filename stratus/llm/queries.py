"""Corpus preparation jobs over a data folder: (spark, data_dir) -> DataFrame.

The folder holds ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` as
``<name>.parquet``.  Each function runs one operation of this package on its
whole table and returns compact columns that describe the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (
    decontamination, exact_dedup, licence_scan, merkle, packing, page_text, quality_trees, repeated_passages, simhash,
    token_records, url_reputation, vector_codes,
)
from stratus.llm import personal_data as personal_data_spans
from stratus.llm.word_tokens import tokenizer_file
from stratus.session import run_dir
from stratus.sources.inputs import read_table

URL_RULES = [
    url_reputation.UrlRule("allow", "org/"), url_reputation.UrlRule("block", "example.org/es/"),
    url_reputation.UrlRule("block", "example.org/en/1"), url_reputation.UrlRule("allow", "com/fr/"),
    url_reputation.UrlRule("block", "com/de/"),
]
QUALITY_THRESHOLD = 0.7


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from every training set."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(url, good): labelled outcomes of pages.

    The number in a page's path is the id of the document it shows; a page is
    good if that document is labelled as of good quality and not toxic.
    """
    shown = F.regexp_extract(url_reputation.url_path(F.col("url")), "/([0-9]{1,18})", 1).try_cast("bigint")
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return read_table(spark, data_dir, "pages").select("url", shown.alias("doc_id")).join(labels, "doc_id").select("url", "good")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be crawled: by rule, else by the reputation of their host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_reputation.judge_urls(pages, page_outcomes(spark, data_dir), URL_RULES).select("row.page_id", "judged.*")


def quality_model(spark: SparkSession, data_dir: str) -> quality_trees.Trees:
    """Quality trees fitted on labelled documents outside the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality_trees.train(read_table(spark, data_dir, "documents"), labels)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    score = quality_trees.quality_score(quality_model(spark, data_dir), F.col("text"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def token_records_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into record files and describe what is read back from them."""
    folder = run_dir(spark, "token_records")
    token_records.write_records(read_table(spark, data_dir, "documents"), folder, tokenizer_file(), end_id=2)
    return token_records.read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    found = exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "row.doc_id", "found.n_words", decontamination.hit_words(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, or terms that give it away."""
    found = personal_data_spans.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(personal_data_spans.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data_spans.span_list(F.col("spans")).alias("spans"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licence notices each document holds."""
    found = licence_scan.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "licences", F.size("licences").alias("n_licences"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    text = page_text.main_text_column(F.col("html"), page_text.train())
    return read_table(spark, data_dir, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle root over all documents, and whether each still leads to it.

    To show that proofs catch changes, every third document (by checksum of its id)
    is verified with its text in lower case.
    """
    def leaf(text: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    rows = merkle.manifest(read_table(spark, data_dir, "documents"), leaf(F.col("text")), F.col("lang"), F.col("doc_id"),
                           {"doc_id": F.col("doc_id"), "seen": leaf(changed)})
    folded = merkle.hex_text(merkle.folded(F.col("seen"), F.col("path")))
    return rows.select("doc_id", *[merkle.hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
                       F.sha2(merkle.hex_text(merkle.siblings(F.col("path"))), 256).alias("proof_sha256"),
                       F.explode(F.array(folded)).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding, with the error it brings, also summed per label."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    codes, books = vector_codes.fit_and_encode(vectors)
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    return repeated_passages.drop_repeats(docs).select(
        "row.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
