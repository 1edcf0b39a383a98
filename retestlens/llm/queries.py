"""The training-data jobs as functions of a session and the folder that holds the tables as ``{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retestlens.llm import classifier, decontamination, licenses, packing, passages, quality, repeats, secrets, simhash, urls, vector_codes

#: Rules that decide before any reputation: verdict, host with its subdomains, start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document, by four-word shingles and up to four differing bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict for each document."""
    return quality.quality_rules(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for each page; hosts earn their reputation by the texts of their pages."""
    pages = table(spark, folder, "pages")
    return urls.judge_urls(pages, urls.page_outcomes(pages), URL_RULES)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    return secrets.scan_secrets(table(spark, folder, "documents"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, learnt from the labelled ones: 0 toxic, 1 of low quality, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    grades = table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    docs = table(spark, folder, "documents")
    return classifier.grade_texts(docs, classifier.train(docs, grades))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that earlier passages of 20 words already hold, and a digest of the rest."""
    left = passages.drop_repeated_passages(table(spark, folder, "documents"), length=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"), sequence_tokens=1024)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each embedding with its squared error, the error of all vectors of its label, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    codes = vector_codes.with_label_error(vector_codes.encode_vectors(vectors, books))
    digest = F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    return codes.select("vec_id", "code", "error", "label_error", digest)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that strings of 200 bytes hold which also stand elsewhere, and a digest of the rest."""
    left = repeats.drop_repeated_strings(table(spark, folder, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
