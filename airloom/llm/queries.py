"""The corpus jobs, each a function of (spark, tables_dir) over the whole tables.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR
names; it must be readable on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import new_workspace
from airloom.llm import (
    language_mixture,
    license_scan,
    license_templates,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    simhash_dedup,
    spelling_variants,
    token_files,
    url_filter,
    vector_search,
    whitening,
)
from airloom.llm.byte_bpe import token_ids
from airloom.llm.frames import is_held_out, stored

GOOD_SCORE = 0.7
SEQUENCE_TOKENS = 2048
QUERY_STEP = 50

URL_RULES = (
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is worth keeping."""
    judged = quality_rules.repetition_quality(_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors, k=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document; a fixed quarter is held out from learning."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality_classifier.learn_quality(documents, labels.where(~is_held_out(F.col("doc_id"))))
    scored = quality_classifier.score_quality(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has already, or nearly so."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_dropped_lines")


def pack_documents(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Where each piece of the documents' tokens stands in the sequences, with its checksum and, if asked for, its ids.

    ``ids`` holds 4 bytes a token. They are set aside while places are found, and joined to them once.
    """
    ids = token_ids(F.col("text"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    pieces = packing.cut_pieces(documents.select("doc_id", ids.alias("ids")), capacity=SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    if with_ids:
        folder = new_workspace(documents.sparkSession, "packing")
        pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), f"{folder}/pieces")
    packed = packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if with_ids:
        return packed.join(pieces.select("piece", "ids"), "piece").select(*columns, "ids")
    return packed.select(*columns)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document's tokens stands in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rules and else by what the rules' URLs teach."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.labelled_by_rules(pages, URL_RULES))
    return url_filter.filter_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that near ones form."""
    found = simhash_dedup.simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again, as counts and digests."""
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    decoded = sentencepiece_codec.decode_ids(encoded.drop("text"), path)
    ids = F.concat_ws(",", F.col("piece_ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document; a fixed quarter is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    profiles = language_mixture.learn_profiles(documents.where(~is_held_out(F.col("doc_id"))))
    found = language_mixture.identify_languages(documents.select("doc_id", "text"), profiles)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as flat token files and read each document's place and checksum back."""
    folder = new_workspace(spark, "token_files")
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, path, end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or contains, and the share of its words that is licence wording."""
    named = {f"phrase {name}": text for name, text in license_templates.PHRASES.items()}
    scanned = license_scan.scan_licenses(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), named | license_templates.TEXTS
    )
    is_phrase = "m -> startswith(m.template, 'phrase ')"
    label = "if(startswith(m.template, 'phrase '), substring(m.template, 8), split(m.template, ' ')[0])"
    base = scanned.withColumn("base", F.expr(f"filter(license_matches, {is_phrase})"))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.expr(f"transform({matches}, m -> {label})"))), ",")

    return base.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("license_matches").alias("labels"),
        F.coalesce(F.try_divide("license_words", "n_words"), F.lit(0.0)).alias("score"),
    )


def word_forms(documents: DataFrame) -> DataFrame:
    """Every frequent word of the documents with its neighbours' number and its more frequent form."""
    return spelling_variants.group_variants(spelling_variants.count_words(documents))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """The main components of every vector of whole numbers, one row each, and its exact distance from the mean."""
    moments = whitening.moments_of(vectors, "vector")
    whitened = whitening.whiten(vectors, moments)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return whitened.withColumn("deviation", moments.deviation(F.col("vector"))).select("*", each).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(moments.n).cast("bigint").alias("n"),
        "deviation",
        "value.whitened",
        "value.explained",
        "identity_error",
    )
