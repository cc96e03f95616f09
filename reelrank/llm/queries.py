"""Each operator applied to the whole of its table, as jobs taking ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` and the other tables the operators
read. The jobs return short rows that identify a result (ids, counts,
digests); the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.llm import (
    bpe, decontamination, language, licenses, mixing, neural_lm, order_minhash, quality, ranked_search, simhash, token_files, vector_codes,
)
from reelrank.llm.texts import bucket, read


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents grouped into near copies by SimHash."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text, and from which items."""
    hits = decontamination.benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return decontamination.hit_report(hits)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: words the target mix takes of every document."""
    docs = read(spark, data_dir, "documents")
    sized = mixing.sized_documents(docs, F.col("doc_id"), F.col("text"), F.col("source"), F.col("doc_id"))
    return mixing.mix(sized).select(F.col("doc").alias("doc_id"), "size", "source_size", "target", "taken")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``, read back from token files of all documents."""
    return encode(spark, read(spark, data_dir, "documents"), data_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, ambiguous``: the language of every document.

    A fifth of the documents, by the checksum of their id, is held out from learning.
    Documents without an id get a language, but are neither learned from nor held out.
    """
    docs = read(spark, data_dir, "documents")
    model = language.learn(docs.where(bucket(F.col("doc_id"), 5) != 0))
    found = language.identify(docs, model)
    return found.select("doc_id", (bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's order-sensitive fingerprint, beside that of its half-replaced text and the next document's."""
    return order_minhash.half_replaced(read(spark, data_dir, "documents"))


#: A document is good for training if it is well formed and not toxic.
GOOD = "quality = 1 and coalesce(toxic, 0) = 0"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, from its text, its source and the source's languages."""
    docs = read(spark, data_dir, "documents")
    return quality.quality(docs, *_quality_model(docs, read(spark, data_dir, "labels")))


def _quality_model(docs: DataFrame, labels: DataFrame) -> tuple[quality.Evidence, float]:
    return quality.learn(docs, labels, F.expr(GOOD)), quality.base_rate(labels, F.expr(GOOD))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a neural language model and under plain word counts.

    The model learns from six sevenths of the documents, by the checksum of their id.
    Documents without an id are scored, but neither learned from nor held out.
    """
    docs, held_out = read(spark, data_dir, "documents"), bucket(F.col("doc_id"), 7) == 2
    model = neural_lm.learn(docs.where(~held_out))
    return neural_lm.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, notices``: license notices in every document, with their places and coverage."""
    return licenses.license_notices(read(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the fifty documents that match each benchmark item best."""
    return ranked_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight code bytes, with how much that loses."""
    return vector_codes.compressed(read(spark, data_dir, "embeddings"))


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every document encoded and decoded again."""
    return bpe.round_trip(read(spark, data_dir, "documents"), default_tokenizer())


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted_documents(docs, *_quality_model(docs, read(spark, data_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the lowest id, of each group of near copies."""
    return simhash.one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often, and as much of them, as the target mix of sources takes."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files and return what these hold of each document."""
    folder = session.run_folder(spark, "token_files")
    token_files.write_token_files(docs, folder, default_tokenizer())
    return token_files.token_digests(spark, folder)
