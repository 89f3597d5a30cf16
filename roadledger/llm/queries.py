"""Queries that run each operator with production settings on a full table in a data directory."""

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from roadledger.llm import (
    exact_dedup,
    packing,
    secret_scan,
    sharding,
    simhash,
    url_filter,
)
from roadledger.llm.byte_bpe import ByteBpe, TokenizerCodec
from roadledger.llm.corpus import in_fold, read_corpus
from roadledger.llm.language_model import BloomLanguageModel
from roadledger.llm.toxicity import ToxicityModel
from roadledger.llm.url_rules import ALLOW, BLOCK, Rule
from roadledger.sources import storage

URL_RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]
# The fold held out from each model's training data, as (fold index, number of folds).
LANGUAGE_MODEL_HELD_OUT = (2, 7)
TOXICITY_HELD_OUT = (0, 5)


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def document_shards(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write shards to `output` or the shared directory and return each document's assignment."""
    path = output or f"{storage.create_session_folder(spark, 'shards')}/documents"
    return sharding.write_shards(read_corpus(spark, sf_dir), path).select(
        "doc_id",
        "shard",
        sharding.shard_prefix().alias("hash_prefix"),
        sharding.text_bytes().alias("n_bytes"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest ID in its component at Hamming distance 3."""
    groups = simhash.find_near_duplicates(read_corpus(spark, sf_dir))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained when deduplicating on whitespace-normalised text."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, sf_dir)).drop(
        "text_hash"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return secrets per document as `kind:start:end`, with counts and a pattern-match digest."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(
        read_corpus(spark, sf_dir), whole_matches=True
    ).select(
        "doc_id",
        *[
            count_secrets(kind).alias(f"n_{kind}")
            for kind, *_ in secret_scan.SECRET_PATTERNS
        ],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND).alias("n_random"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's trigram log10 probability, with an exact unigram baseline."""
    docs = read_corpus(spark, sf_dir)
    is_held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    model = BloomLanguageModel.fit(docs.filter(~is_held_out))
    return model.vocabulary.score(model.score(docs.select("doc_id", "text"))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed based on its URL, falling back to its alias URLs."""
    return url_filter.filter_urls(read_corpus(spark, sf_dir, "pages"), URL_RULES)


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks for packing, each with its token IDs and their checksum."""
    path = _vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    tokenizer = ByteBpe.from_json(docs.sparkSession, path, match_special_tokens=True)
    return packing.chunk_documents(docs, tokenizer).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = build_token_chunks(read_corpus(spark, sf_dir), tokenizer_dir)
    return packing.assign_chunks_to_sequences(chunks.drop("ids"))


def _compute_digests(codec: TokenizerCodec, tokens: pa.StructArray) -> pa.Array:
    ids = tokens.field("ids")
    end_offsets = tokens.field("ends")
    fields = {
        "n_tokens": ids.value_lengths().cast(pa.int64()),
        "ids_sha256": [
            sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids
        ],
        "decoded_sha256": [
            sha256(text).hexdigest() for text in codec.decode(ids).to_pylist()
        ],
        "last_offset": [row[-1].as_py() if len(row) else 0 for row in end_offsets],
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokenizer = ByteBpe.from_ranks(
        spark, _vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return_type = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, last_offset long"
    )
    # Spark chains the two nested UDFs in one Python worker, so the tokens stay in that process.
    digests = tokenizer.apply(_compute_digests, tokenizer.tokens(), return_type).alias(
        "digests"
    )
    return (
        read_corpus(spark, sf_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def fit_toxicity(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on `docs` with the labels in `sf_dir`, except held-out ones."""
    labels = read_corpus(docs.sparkSession, sf_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~in_fold(*TOXICITY_HELD_OUT)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_corpus(spark, sf_dir)
    is_held_out = in_fold(*TOXICITY_HELD_OUT)
    scored = fit_toxicity(docs, sf_dir).score(docs)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
