"""Predefined corpus jobs over a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Each job takes ``(spark, data_dir)``. Jobs that train a model hold out some documents by a checksum of their id and flag
them as ``held_out``, so the result can be evaluated on unseen rows. Unless a path is given, tokenizer files are loaded
from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from routeshift.llm.byte_pairs import BytePairCodec
from routeshift.llm.chunked_bpe import decode_ids, encode_texts
from routeshift.llm.decontamination import flag_contamination
from routeshift.llm.divergence import audit_sources
from routeshift.llm.language_id import identify_languages, train_language_classifier
from routeshift.llm.lm_scoring import score_documents
from routeshift.llm.merkle import Manifest, verify_documents, write_manifest
from routeshift.llm.piece_codec import encode_pieces
from routeshift.llm.piece_model import PieceModel
from routeshift.llm.quality import assess_quality
from routeshift.llm.simhash import find_near_duplicate_groups
from routeshift.llm.text_encoder import TextEncoder
from routeshift.llm.token_counts import count_tokens
from routeshift.llm.token_store import read_token_store, write_token_store
from routeshift.llm.toxicity import score_toxicity, train_toxicity_model
from routeshift.workspace import new_temp_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(path: str | None = None) -> PieceModel:
    return PieceModel.load(path or _get_tokenizer_path("piece_bpe_32k.model"))


def _get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Give the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word statistics, perplexity and the quality filter result for each document."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    held_out = _in_fold(3, 1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, keep=["doc_id", "held_out"]).selectExpr(
        "doc_id",
        "held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
        "size(hits) AS n_hits",
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids, with reference library parity and round-trip checks."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, load_piece_model(model_path), round_trip=True, strict_parity=True
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(5, 0)
    )
    return identify_languages(
        docs,
        train_language_classifier(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, length and token id CRC-32."""
    store_dir = out_dir or new_temp_path(spark, "tokens")
    encoder = TextEncoder(tokenizer_path or _get_tokenizer_path("byte_bpe_50k.json"))
    write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, encoder, end_id
    )
    stored = read_token_store(spark, store_dir, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def recurrent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log-likelihoods under recurrent and unigram models trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(7, 2)
    )
    return score_documents(docs, ~col("held_out"), keep=["doc_id", "held_out"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark passage."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document, keeping its language and source for budgeting a training mix."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, load_piece_model(model_path), keep=["doc_id", "lang", "source"]
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of all documents and return each source's subroot along with the root."""
    manifest = write_manifest(
        read_table(spark, data_dir, "documents"),
        out_dir or new_temp_path(spark, "manifest"),
    )
    return (
        manifest.subroots()
        .withColumnRenamed("group", "source")
        .withColumn("root", lit(manifest.root or ""))
    )


def manifest_check(spark: SparkSession, data_dir: str, manifest_dir: str) -> DataFrame:
    """Verify each document against a stored manifest."""
    checked = verify_documents(
        read_table(spark, data_dir, "documents"), Manifest.read(spark, manifest_dir)
    )
    return checked.select("doc_id", "leaf", "verified")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's overrepresented terms and vocabulary divergence from every other source, per language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.load(
        ranks_path or _get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    encoded = encode_texts(read_table(spark, data_dir, "documents"), codec, packed=True)
    with_digests = encoded.selectExpr("*", "sha2(ids, 256) AS ids_sha256")
    decoded = decode_ids(with_digests, codec, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.selectExpr(
        "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
    )
