"""The operators applied to whole tables: each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentsignal.llm.byte_pairs import byte_token_roundtrip
from rentsignal.llm.language_id import identify, train_languages
from rentsignal.llm.minhash import MinHashSettings, near_duplicates
from rentsignal.llm.packing import pack
from rentsignal.llm.pivot_search import top_k
from rentsignal.llm.ranked_search import ranked_search
from rentsignal.llm.repeats import remove_repeats
from rentsignal.llm.repetition import repetition_report
from rentsignal.llm.scoring import score_texts
from rentsignal.llm.subwords import tokenizer_path
from rentsignal.llm.transducer import encode_and_decode
from rentsignal.llm.url_filter import judge_urls
from rentsignal.llm.warc import read_archives, write_archives

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int = 5):
    """A document's fold, from a checksum of its id: the same on every run."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of four fifths of them; the rest are held out."""
    docs = table(spark, data_dir, "documents")
    scores = score_texts(docs, docs.where(fold() != 1), tokenizer_path())
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    docs = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners, by inner product, of every twentieth embedding among all others.

    Components are rounded down to 64ths, so that scores are exact.
    """
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    # Past this length a score could exceed a long; null and infinite components fail the test too.
    length = F.aggregate("embedding", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x.cast("double") * 4096.0)
    finite = F.coalesce(length < 2.0**62, F.lit(False))
    vectors = table(spark, data_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest are held out."""
    docs = table(spark, data_dir, "documents")
    model = train_languages(docs.where(fold() != 0))
    return identify(docs, model).select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def run_token_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to subword ids and decoded again, as digests."""
    return encode_and_decode(table(spark, data_dir, "documents"), tokenizer_path())


def run_web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, equal payloads once, and read back."""
    archives = write_archives(table(spark, data_dir, "pages"), date="2025-01-01T00:00:00Z")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 subword ids from all documents: where each piece goes."""
    return pack(table(spark, data_dir, "documents"), tokenizer_path())


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), MinHashSettings(percent=85))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def run_repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition inside every document, and whether the document is kept."""
    return repetition_report(table(spark, data_dir, "documents"))


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=50)


def run_byte_token_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level ids and decoded again, as digests."""
    return byte_token_roundtrip(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
