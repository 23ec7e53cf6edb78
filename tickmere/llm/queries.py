"""Predefined corpus queries. Each takes (spark, data_dir) and applies one operator to a whole table.

``data_dir`` contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding, label) as Parquet. The tokenizer file is read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmere.llm import (
    embedding_dedup,
    hamming_search,
    licenses,
    packing,
    sharding,
    simhash,
    substrings,
    token_counts,
    toxicity,
    transducer,
)
from tickmere.llm.bpe import Vocabulary
from tickmere.llm.toxicity_model import ToxicityModel
from tickmere.sources.datasets import dataset_path
from tickmere.storage import escape_glob, create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOD_TOKEN_ID = 0
TOKEN_LIMIT = 512
NEIGHBOURS = 10
QUERY_STRIDE = 100
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOXICITY_THRESHOLD = 0.3
SHARD_BYTES = 16 << 20
REPEAT_WINDOW_WORDS = 20
DUPLICATE_COSINE_THRESHOLD = 0.98

_load_vocabulary = functools.cache(Vocabulary.load)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(dataset_path(data_dir, name)))


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    return _load_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk with its token IDs and their checksum."""
    chunks = packing.pack(
        docs, load_default_vocabulary(), SEQUENCE_LENGTH, EOD_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the cost-balanced training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and decoded text."""
    tokenized = transducer.round_trip(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the 512-token context limit."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector by sign-bit Hamming distance, including self-matches."""
    codes = read_table(spark, data_dir, "embeddings").withColumn(
        "code", hamming_search.sign_code("embedding")
    )
    return hamming_search.find_nearest_codes(
        codes, codes.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


NEAREST_EMBEDDINGS_SQL = """
WITH signs AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, r.vec_id, len([1 FOR pair IN list_zip(q.bits, r.bits) IF pair[1] <> pair[2]]) AS bits
    FROM signs q JOIN signs r ON len(q.bits) = len(r.bits)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY bits, vec_id)::INT AS rank, vec_id,
    bits::INT AS distance
FROM distances QUALIFY rank <= 10
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and its component's minimum ID (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.with_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_window",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text and read back their shard assignments."""
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_BYTES
    )
    written = sharding.write_shards(assigned, create_scratch_folder(spark, "shards"))
    return written.select("doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's verbatim license-name (base) matches, all matched labels and highest score."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    all_matches = F.col("matches")
    verbatim_matches = F.filter("matches", lambda match: match["verbatim"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(verbatim_matches).cast("long").alias("n_base"),
        F.array_min(verbatim_matches["start"]).alias("first_word"),
        F.array_max(verbatim_matches["start"]).alias("last_word"),
        format_labels(verbatim_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["containment"]), F.lit(0.0)).alias("score"),
    )


NAMED_LICENSES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), phrases (phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), following AS (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), places AS (
    SELECT row_no, place, label FROM following JOIN phrases ON ahead[1] = phrase[1] AND ahead[:len(phrase)] = phrase
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (row_no) GROUP BY row_no
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeats of earlier 20-word windows and hash the remaining words."""
    cleaned = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), REPEAT_WINDOW_WORDS
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_SUBSTRINGS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS ahead
    FROM words
), judged AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (same label, cosine similarity >= 0.98) and its component's minimum ID."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(
        vectors, DUPLICATE_COSINE_THRESHOLD, group="label"
    )
