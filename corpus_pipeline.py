"""Five-stage pipeline from raw documents to token ids. Each stage is written to Parquet before the next reads it.

Every stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.llm import merge_dropout
from reelwire.llm.decontamination import drop_contaminated
from reelwire.llm.jaccard_join import drop_near_duplicates
from reelwire.llm.language_id import drop_unidentified, fit_language_model
from reelwire.llm.queries import read_corpus_table
from reelwire.llm.secret_scan import redact_secrets
from reelwire.scratch import resolve_output_folder
from reelwire.session import build_session
from reelwire.sources import filesystem
from reelwire.sources.tables import write_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents, then drop documents with no letters or no clear language.

    Null and empty texts are dropped. A null `lang` only excludes a document from training. Duplicate rows are kept or
    dropped together.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact and near duplicates.

    Documents with no words or no id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and set `n_chars` to its new length (null for a null text). No rows are dropped."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each `doc_id` with its SentencePiece token ids, using merge dropout. Null or empty text has no tokens."""
    return merge_dropout.encode(docs, merge_dropout.Vocabulary()).select(
        "doc_id", "token_ids", "n_tokens", "lossless"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Run the stages on the `documents` table. Each stage's output is saved under its name in `output_dir`, if given.

    To resume an interrupted run or rerun only the later stages, set `after` to the last stage whose output in
    `output_dir` should be reused. Raises an error if that stage did not complete.
    """
    output_root = resolve_output_folder(spark, output_dir)
    if after is None:
        n_completed = 0
        docs = read_corpus_table(spark, sf_dir, "documents")
    else:
        filesystem.require_paths(spark, f"{output_root}/{after}/_SUCCESS")
        n_completed = [name for name, _ in STAGES].index(after) + 1
        docs = spark.read.parquet(f"{output_root}/{after}")
    for name, stage in STAGES[n_completed:]:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of raw documents into token ids."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents and benchmark tables"
    )
    parser.add_argument("output_dir", help="where the result of each stage is written")
    parser.add_argument(
        "--after",
        choices=dict(STAGES),
        help="go on from the stored result of this stage",
    )
    options = parser.parse_args()
    print(
        f"Encoded {run(build_session(), options.data_dir, options.output_dir, options.after).count()} documents."
    )
