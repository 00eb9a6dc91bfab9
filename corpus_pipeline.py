"""Corpus preprocessing pipeline: quality and language filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the retained rows with all input columns,
regardless of column names. Rows are evaluated individually, so null and duplicate ids are safe. Null and empty texts
are dropped by the first two stages, and every stage accepts an empty table.

``python corpus_pipeline.py DATA_DIR OUT_DIR`` checkpoints each stage's output and resumes when rerun.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from routeshift.llm.decontamination import BenchmarkIndex
from routeshift.llm.language_id import (
    UNDETERMINED,
    assess_languages,
    train_language_classifier,
)
from routeshift.llm.piece_codec import encode_pieces
from routeshift.llm.quality import assess_quality
from routeshift.llm.queries import load_piece_model, read_table
from routeshift.llm.simhash import find_near_duplicate_groups
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.session import build_session
from routeshift.sources.releases import publishing
from routeshift.workspace import ScratchFolder, exists, stage, temporary_staging

MIN_LANGUAGE_SCORE = 0.65


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct to avoid column name collisions with the operators.

    The added ``key`` sorts rows by id, nulls last, and distinguishes different texts that share an id.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    return docs.select(key.alias("key"), "text", "lang", struct("*").alias("document"))


def _filter_by_keys(packed_docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to ``keys``, staged so their actual size determines whether a shuffle is needed."""
    return lookup_join(
        packed_docs.select("key", "document"),
        stage(keys.toDF("key"), "keys"),
        ["key"],
        how,
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside the perplexity bands of their language."""
    packed_docs = _pack_documents(docs).withColumn("key", struct("key", "lang"))
    rejected_keys = (
        assess_quality(packed_docs, keep=["key"])
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return _filter_by_keys(packed_docs, rejected_keys, "anti").select("document.*")


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's languages.

    The predicted language must score at least ``MIN_LANGUAGE_SCORE``, and the text must not be an outlier for it.
    If there are no labeled documents to train on, only texts that contain no letters are dropped.
    """
    classifier = train_language_classifier(docs)
    if not classifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = assess_languages(_pack_documents(docs), classifier, keep=["document"])
    is_confident = (
        f"lang_pred != '{UNDETERMINED}' AND score >= {MIN_LANGUAGE_SCORE} AND typical"
    )
    return predictions.filter(is_confident).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, dropping any exact duplicates of it."""
    packed_docs = _pack_documents(docs)
    groups = find_near_duplicate_groups(
        packed_docs, doc_id="key", shingle_words=3, max_distance=2
    )
    dedup_flags = summarize(
        groups,
        ["doc_id"],
        leads="bool_and(doc_id = component_id)",
        repeated="count(*) > 1",
    )
    duplicates = stage(dedup_flags.filter("repeated OR NOT leads"), "surplus")
    deduplicated = _filter_by_keys(packed_docs, duplicates.select("doc_id"), "anti")
    repeated_canonical_keys = duplicates.filter("leads").select("doc_id")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            _filter_by_keys(
                packed_docs, repeated_canonical_keys, "semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    packed_docs = _pack_documents(docs)
    contaminated_keys = BenchmarkIndex(
        read_table(spark, sf_dir, "benchmark")
    ).contaminated(packed_docs, doc_id="key")
    return _filter_by_keys(packed_docs, contaminated_keys, "anti").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and flag whether they round-trip to the original text.

    Fails if the ids for any full text differ from the reference library's, since that would cause training/serving
    skew. Retains the ``doc_id``, ``lang`` and ``source`` columns if present.
    """
    passthrough_columns = [
        name for name in ("doc_id", "lang", "source") if name in docs.columns
    ]
    encoded = encode_pieces(
        docs,
        load_piece_model(),
        keep=passthrough_columns,
        round_trip=True,
        strict_parity=True,
    )
    error_message = concat(
        lit("No parity with sentencepiece for "),
        to_json(struct(*passthrough_columns, "n_tokens")),
    )
    return encoded.filter(assert_true("parity", error_message).isNull())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage_fn in STAGES:
        folder = ScratchFolder(spark, name)
        with temporary_staging():
            stage_fn(spark, docs, sf_dir).write.parquet(folder.path)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.parquet(folder.path)
        previous_folder = folder
    return docs


def run_resumably(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage's output as ``NAME.parquet`` in ``out_dir`` and return all outputs.

    An output is published only once it is complete. The run resumes from the first stage with no output, so use a new
    ``out_dir`` for different input documents.
    """
    docs = read_table(spark, data_dir, "documents")
    results = {}
    should_run = False
    for name, stage_fn in STAGES:
        should_run = should_run or not exists(spark, f"{out_dir}/{name}.parquet")
        if should_run:
            with temporary_staging(), publishing(spark, out_dir) as pending_dir:
                stage_fn(spark, docs, data_dir).write.parquet(
                    f"{pending_dir}/{name}.parquet"
                )
        docs = results[name] = read_table(spark, out_dir, name)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "out_dir", help="gets the result of each stage; give it again to resume"
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    for name, docs in run_resumably(
        build_session(args.master), args.data_dir, args.out_dir
    ).items():
        print(f"{docs.count():>15,} documents in {args.out_dir}/{name}.parquet")


if __name__ == "__main__":
    main()
