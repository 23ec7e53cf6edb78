"""Build training sequences from raw documents: filter toxic text, deduplicate documents and substrings, and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Inputs may contain
null, empty or very long texts and null or duplicate ids, or have no rows; see each stage for how these are handled.
Extra columns pass through unchanged, regardless of their names.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--assemble]``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickmere import storage
from tickmere.llm import frames, packing, queries, simhash, substrings, toxicity
from tickmere.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts with no words or a toxicity score below 0.3, using a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. All texts without words form a single group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus, updating ``n_chars`` if the column exists.

    Documents that lose all their words are dropped. Those that lose none are unchanged, even if the text is null.
    """
    return substrings.deduplicate_substrings(
        docs, queries.REPEAT_WINDOW_WORDS, length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the pieces of 1,024-token sequences with their token ids. Null or empty text yields only the EOD token."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    stage_dirs = []
    for name, stage in STAGES:
        stage_dirs.append(storage.create_scratch_folder(spark, name))
        with storage.temporary_steps(spark), frames.short_lived_shuffles(spark):
            docs = storage.write_and_read_back(
                stage(spark, docs, sf_dir), stage_dirs[-1]
            )
        if len(stage_dirs) > 1:
            storage.remove_tracked_path(spark, stage_dirs.pop(0))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    parser.add_argument(
        "--assemble",
        action="store_true",
        help="write a padded row per sequence instead",
    )
    args = parser.parse_args()
    result = run(build_session("corpus pipeline"), args.data_dir)
    if args.assemble:
        result = packing.assemble(
            result, queries.SEQUENCE_LENGTH, pad_id=queries.EOD_TOKEN_ID
        )
    result.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
