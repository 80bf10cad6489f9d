"""Training-data jobs over the landed tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwin.llm.embedding_dedup import near_vectors
from trailwin.llm.fingerprints import fingerprint_documents
from trailwin.llm.jaccard_join import near_duplicates
from trailwin.llm.language_id import fit_languages, identify_languages
from trailwin.llm.line_dedup import remove_repeated_passages
from trailwin.llm.secret_scan import KINDS, fit_secret_network, scan_secrets
from trailwin.llm.source_mix import mix_sources
from trailwin.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity
from trailwin.llm.url_filters import ALLOW, BLOCK, UrlGlob, UrlRule, judge_urls
from trailwin.llm.warc import read_warc, write_warc
from trailwin.llm.word_bpe import encode_documents, read_vocabulary
from trailwin.sources.tables import new_run_dir, read_table

#: Address rules of the crawl; the longest that fits a URL decides.
URL_RULES = (
    UrlRule(BLOCK, "net/"),
    UrlRule(ALLOW, "example.net/en/"),
    UrlRule(BLOCK, "example.com/de/"),
    UrlRule(ALLOW, "org/fr/"),
)
#: Wildcards for hosts and pages that no address rule covers.
URL_GLOBS = (
    UrlGlob(BLOCK, "*.spam-**"),
    UrlGlob(BLOCK, "*-pills.**"),
    UrlGlob(BLOCK, "*.casino-**"),
    UrlGlob(BLOCK, "*/**/login"),
    UrlGlob(BLOCK, "*/**/cart/**"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's URL."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES, URL_GLOBS)


def _held_out() -> Column:
    """Whether a model never sees a document's labels: ids whose CRC-32 leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the languages of a held-out third."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents, fit_languages(documents.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out third.

    ``held_out`` marks that third: ids whose CRC-32 leaves 1 when divided by 3.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "spans",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(documents).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source", "mix.copies"
    )


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text that they decode to."""
    encoded = encode_documents(read_table(spark, folder, "documents"), word_vocabulary(), decode=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the later copies of repeated passages."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, removed="removed_lines")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in every document.

    A place is written ``kind:start:end``; ``base_sha256`` digests those of the
    fixed rules, ``spans`` lists all.
    """
    documents = read_table(spark, folder, "documents")
    findings = F.col("findings")
    rules = F.filter(findings, lambda f: f["kind"] != KINDS[-1])

    def number(kind: str) -> Column:
        return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return scan_secrets(documents, fit_secret_network(documents)).select(
        "doc_id", *[number(kind) for kind in KINDS[:-1]], F.sha2(places(rules), 256).alias("base_sha256"), places(findings).alias("spans")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the WARC archives of all pages say about each page after writing and reading them."""
    archive = new_run_dir(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return read_warc(spark, archive).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "uri"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings that point in nearly the same direction."""
    return near_vectors(read_table(spark, folder, "embeddings"))
