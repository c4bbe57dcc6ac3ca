"""Five-stage pipeline that builds a training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Null values, empty and very long texts,
duplicate rows, extra columns and empty tables are handled as described in each stage's docstring.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from hiremill.llm.corpus import WORD_PATTERN, pack_docs, read_corpus_table, unpack_docs
from hiremill.llm.decontamination import drop_contaminated
from hiremill.llm.jaccard_join import drop_near_duplicates
from hiremill.llm.line_dedup import drop_similar_lines
from hiremill.llm.mixing import mix_sources
from hiremill.llm.quality_classifier import filter_by_quality, train_quality_model
from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.scratch import keeps_only_result, tidying_up
from hiremill.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop documents that score below 0.3.

    Null text is scored as empty text.
    """
    docs = repartition_for_parallelism(docs)
    return filter_by_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words as a result.

    ``n_chars`` is recomputed when the text changes. Texts that had no words pass through unchanged.
    """
    deduped = drop_similar_lines(
        pack_docs(
            repartition_for_parallelism(docs), doc_id=col("doc_id"), text=col("text")
        )
    )
    is_changed = col("n_removed") > 0
    deduped = deduped.filter(~is_changed | col("text").rlike(WORD_PATTERN))
    if "n_chars" not in docs.columns:
        return unpack_docs(deduped, "text")
    n_chars = when(is_changed, length("text")).otherwise(col("doc.n_chars"))
    return unpack_docs(deduped, "text", n_chars=n_chars)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of their five-word shingles.

    The smallest id in each group is kept. Texts with no words are never grouped, and rows with the
    same id and text are reduced to one.
    """
    return drop_near_duplicates(repartition_for_parallelism(docs), width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_for_parallelism(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources using weights 1, 2 and 3, assigned round-robin.

    Each document appears 0 to 3 times, numbered by ``copy``. A null source sorts last, and texts
    with no words are excluded.
    """
    return mix_sources(repartition_for_parallelism(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix."""
    return _run_stages(
        read_corpus_table(spark, sf_dir, "documents"), sf_dir, len(STAGES)
    )


@keeps_only_result
def _run_stages(docs: DataFrame, sf_dir: str, count: int) -> DataFrame:
    """Run the first ``count`` stages.

    Each stage's output is written as Parquet and deleted once the next stage's output is written.
    """
    stage_input = _run_stages(docs, sf_dir, count - 1) if count > 1 else docs
    _, stage = STAGES[count - 1]
    return stage(docs.sparkSession, stage_input, sf_dir)


def main() -> None:
    """Write the training mix of a folder of tables."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as .parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args, spark = parser.parse_args(), build_session()
    with tidying_up(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
