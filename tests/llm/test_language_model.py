import math
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import bloom_counts, language_model
from roadledger.llm.language_model import MAX_TRUST, PRIOR_COUNT, BloomLanguageModel
from roadledger.llm.queries import language_model_scores
from roadledger.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    documents,
    generate_text,
    table_rows,
)
from tests.support.compare import assert_rows, to_tuples
from tests.support.shuffles import shuffle_files, shuffled_bytes

ROWS = EDGE_CASE_ROWS + [
    (100 + n, generate_text(n, 40) + f" rare{n // 2}") for n in range(30)
]


def tokens(text):
    return [*ascii_words(text), None]


def unigram_scorer(texts):
    counts = Counter(token for text in texts for token in tokens(text))
    denominator = counts.total() + len(counts) + 1

    def score(text):
        freqs = [counts[token] for token in tokens(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((c + 1) / denominator) for c in freqs),
        )

    return score, counts.total(), denominator


def trigram_scorer(texts, denominator):
    def iter_ngrams(text):
        padded = [None, *tokens(text)]
        for end in range(2, len(padded) + 1):
            yield [tuple(padded[end - n : end]) for n in (1, 2, 3) if n <= end]

    counts = Counter(
        ngram for text in texts for ngrams in iter_ngrams(text) for ngram in ngrams
    )

    def get_quantized_count(ngram):
        count = counts[ngram]
        return 1.5 * 2 ** (count.bit_length() - 1) - 0.5 if count else 0

    def interpolate_prob(unigram, *higher_order_ngrams):
        prob = (get_quantized_count(unigram) + 1) / denominator
        for ngram in higher_order_ngrams:
            context_count = get_quantized_count(ngram[:-1])
            weight = MAX_TRUST * context_count / (context_count + PRIOR_COUNT)
            prob = (
                weight * get_quantized_count(ngram) / max(context_count, 1)
                + (1 - weight) * prob
            )
        return prob

    return lambda text: sum(
        math.log10(interpolate_prob(*ngrams)) for ngrams in iter_ngrams(text)
    )


def test_language_model_scores_match_reference_scorers(spark, sample_dir):
    texts = dict(table_rows(sample_dir))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    score_unigrams, total_tokens, denominator = unigram_scorer(train_texts)
    score_trigrams = trigram_scorer(train_texts, denominator)

    rows = to_tuples(language_model_scores(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, is_held_out, n_tokens, n_known, train_tokens, base_score, _ in rows:
        assert (is_held_out, train_tokens) == (held_out[doc_id], total_tokens)
        assert (n_tokens, n_known, base_score) == pytest.approx(
            score_unigrams(texts[doc_id]), rel=1e-9
        )

    held_out_rows = [row for row in rows if row[1]]
    error = sum(abs(row[6] - score_trigrams(texts[row[0]])) for row in held_out_rows)
    assert error / sum(row[2] for row in held_out_rows) < 0.02
    assert sum(row[6] for row in held_out_rows) > sum(row[5] for row in held_out_rows)


def test_singleton_ngrams_contribute_to_score(spark):
    text = " ".join(f"word{n}" for n in range(200))
    *_, denominator = unigram_scorer([text])
    docs = documents(spark, [(1, text)])
    model = BloomLanguageModel.fit(docs)
    for scored in (model.score(docs), model.score(docs, broadcast_bytes=0)):
        assert scored.first()["score"] == pytest.approx(
            trigram_scorer([text], denominator)(text), abs=1
        )


def test_unigram_scores_are_exact_with_partially_broadcast_vocabulary(
    spark, as_if_large
):
    score_unigrams, *_ = unigram_scorer(text for _, text in ROWS[::2])
    vocabulary = Vocabulary.count(documents(spark, ROWS[::2]))
    scored = vocabulary.score(documents(spark, ROWS), common_words=200)
    actual = scored.select(
        "doc_id", "n_tokens", "n_known", "base_score", "part", "`a.b`"
    )
    assert_rows(
        actual,
        [(doc_id, *score_unigrams(text), "part", "a.b") for doc_id, text in ROWS],
    )


def test_sharded_lookup_scores_match_broadcast(spark, as_if_large):
    docs = documents(spark, ROWS)
    model = BloomLanguageModel.fit(documents(spark, ROWS[::2]), ngrams_per_shard=20_000)
    broadcast_df = model.score(docs)
    assert model.shard_count > 5
    assert_rows(
        model.score(docs, broadcast_bytes=0).to(broadcast_df.schema),
        to_tuples(broadcast_df),
    )
    assert all(
        -math.inf < score < 0 for (score,) in to_tuples(broadcast_df.select("score"))
    )


@pytest.mark.parametrize("share", [0.5, 0.99])
def test_partial_broadcast_scores_match_full_broadcast(spark, monkeypatch, share):
    model = BloomLanguageModel.fit(documents(spark, ROWS[::2]), ngrams_per_shard=20_000)
    # One partition issues several lookup requests; another has a document with almost no keys.
    large_df = documents(
        spark,
        ROWS + [(n, generate_text(n, n % 5)) for n in range(70_000)],
        partitions=1,
    )
    docs = large_df.union(documents(spark, [(0, None)], partitions=2))
    # Lower the limit so that lookups are served by several replicas of each shard.
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 20_000)
    expected = model.score(docs)
    actual = model.score(docs, broadcast_bytes=int(share * model.shards.size))
    assert Counter(to_tuples(actual.to(expected.schema))) == Counter(
        to_tuples(expected)
    )


def test_sharded_lookup_does_not_shuffle_text(spark, as_if_large):
    docs = documents(spark, ROWS)
    scored = BloomLanguageModel.fit(docs).score(docs, broadcast_bytes=0)
    assert shuffled_bytes(scored) < sum(len(text or "") for _, text in ROWS) / 100


def test_fit_and_score_clean_up_shuffle_files(spark):
    docs = documents(spark, ROWS)
    initial_files = shuffle_files(spark)
    initial_tables = spark.catalog.listTables()
    initial_conf = spark.conf.getAll

    def get_remaining_shuffle_bytes():
        return sum(
            size
            for name, size in shuffle_files(spark).items()
            if name not in initial_files
        )

    scored = BloomLanguageModel.fit(docs).score(docs, broadcast_bytes=0)
    assert len(scored.collect()) == len(ROWS)
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while get_remaining_shuffle_bytes() > 20_000 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_remaining_shuffle_bytes() <= 20_000
    assert (spark.catalog.listTables(), spark.conf.getAll) == (
        initial_tables,
        initial_conf,
    )


def test_lookup_requests_and_responses_are_compact_and_lossless():
    rng = np.random.default_rng(0)
    keys = np.append(
        rng.integers(0, 2**64, 60_000, np.uint64), np.uint64([0, 2**64 - 1])
    )
    observed_keys = np.repeat(keys, rng.geometric(0.5, len(keys)) - 1)
    key_counts = pa.table(bloom_counts.count_keys_by_shard(observed_keys, 3))
    bitsets = [
        bloom_counts.build_shard(key_counts.take([n]), 1)["bits"][0].as_py()
        for n in range(3)
    ]

    def build_filter(shards):
        return bloom_counts.LogFrequencyFilter(*bloom_counts.concat_shards(shards), 1)

    addresses, inverse = np.unique(
        bloom_counts.get_key_addresses(keys, 3), return_inverse=True
    )
    requests = bloom_counts.encode_lookup_requests(addresses)["gaps"].to_pylist()
    responses = [
        build_filter([bits]).answer(request) for bits, request in zip(bitsets, requests)
    ]
    levels = bloom_counts.decode_lookup_responses(
        pa.table({"shard": [2, 1, 0], "levels": responses[::-1]})
    )
    assert np.array_equal(levels[inverse], build_filter(bitsets).levels(keys))
    assert sum(map(len, requests + responses)) < 3 * len(keys)


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**63, 40_000, np.uint64) * np.uint64(2)
    counts = np.concatenate([rng.geometric(0.1, 20_000), np.zeros(20_000, int)])
    batches = np.array_split(rng.permutation(np.repeat(keys, counts)), 2)
    key_counts = pa.Table.from_batches(
        [bloom_counts.count_keys_by_shard(batch, 3) for batch in batches]
    )
    shards = [
        bloom_counts.build_shard(key_counts.take([n, n + 3]), 1)["bits"][0]
        for n in range(3)
    ]
    filter_data = bloom_counts.concat_shards([shard.as_py() for shard in shards])
    levels = bloom_counts.LogFrequencyFilter(*filter_data, 1).levels(keys)
    errors = levels - np.array([int(count).bit_length() for count in counts])
    assert errors.min() == 0 and (errors > 0).mean() < 0.02


def test_fit_and_score_handle_empty_input(spark):
    empty_df = documents(spark, [])
    model = BloomLanguageModel.fit(empty_df)
    scored = model.vocabulary.score(model.score(documents(spark, [(1, "two words")])))
    assert_rows(
        scored.select("n_tokens", "n_known", "base_score", "score"), [(3, 0, 0.0, 0.0)]
    )
    assert model.vocabulary.score(model.score(empty_df)).count() == 0


def test_sharded_lookup_handles_empty_requests(spark):
    model = BloomLanguageModel.fit(
        documents(spark, [(1, "two words")]), ngrams_per_shard=1
    )
    assert model.score(documents(spark, []), broadcast_bytes=0).count() == 0
    # Most shards are empty, and at some broadcast limits the document needs no shard lookups.
    docs = documents(spark, [(1, None)])
    expected = model.score(docs).first()["score"]
    for limit in (0, model.shards.size - 1):
        assert model.score(docs, broadcast_bytes=limit).first()["score"] == expected
