"""The insults in this module are synthetic test data."""

import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from roadledger.llm.queries import toxicity_scores
from roadledger.llm.toxicity import FtrlParams, ToxicityModel, learn_weights
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table_rows,
    write_corpus,
)
from tests.support.compare import assert_rows, to_tuples


def generate_comment(n):
    """Generate a comment whose class depends only on the order of two non-adjacent words."""
    first, last = ("You", "grub!") if n % 4 == 0 else ("grub", "you,")
    return f"{generate_text(n, 8)} {first} word{n} {last} {generate_text(-n, 8)}"


ROWS = [(100 + n, generate_comment(n)) for n in range(1600)]
TOXIC_LABELS = {doc_id: int(doc_id % 4 == 0) for doc_id, _ in ROWS}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_learns_skip_grams_across_partitions_and_scores_edge_cases(spark, as_if_large):
    docs_df = documents(
        spark, ROWS + EDGE_CASE_ROWS + [(5000, generate_text(1, 300) + " you old grub")]
    )
    labels_df = labels(
        spark,
        [*list(TOXIC_LABELS.items())[:1200] * 2, (None, 1), (1, None), (2, 0), (8, 0)],
    )
    model = ToxicityModel.fit(docs_df, labels_df, FtrlParams(part_bytes=60_000))
    scored_rows = to_tuples(model.score(docs_df).select("doc_id", "score", "predicted"))
    assert len(scored_rows) == len(ROWS) + len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )
    predictions = {doc_id: predicted for doc_id, _, predicted in scored_rows}
    assert (
        sum(predictions[doc_id] == TOXIC_LABELS[doc_id] for doc_id, _ in ROWS[1200:])
        >= 392
    )
    assert predictions[5000] == 1 and len(model.features) < 500

    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert_rows(
        non_toxic_df.select("doc_id"), [(row[0],) for row in scored_rows if not row[2]]
    )


def test_detects_unseen_insult_variants_by_stem(spark):
    rows = [
        (n, f"{generate_text(n, 8)} {'grübel' if TOXIC_LABELS[n] else 'gentle'}{n}")
        for n in TOXIC_LABELS
    ]
    model = ToxicityModel.fit(
        documents(spark, rows), labels(spark, list(TOXIC_LABELS.items())[:1200])
    )
    scored_df = model.score(documents(spark, rows[1200:]))
    assert_rows(
        scored_df.select("doc_id", "predicted"), list(TOXIC_LABELS.items())[1200:]
    )


def test_classifies_most_held_out_sample_documents_correctly(spark, sample_dir):
    true_labels = dict(table_rows(sample_dir, "labels", ["doc_id", "toxic"]))
    rows = to_tuples(toxicity_scores(spark, sample_dir))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in rows)
    label_pairs = [
        (true_labels[row[0]], row[3])
        for row in rows
        if row[1] and row[0] in true_labels
    ]
    assert label_pairs.count((0, 1)) <= 1 and label_pairs.count(
        (1, 1)
    ) >= label_pairs.count((1, 0))


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    flipped_labels = {
        n: int(zlib.crc32(str(n).encode()) % 5 == 0) ^ toxic
        for n, toxic in TOXIC_LABELS.items()
    }
    baseline_df, flipped_df = (
        toxicity_scores(
            spark,
            write_corpus(tmp_path_factory.mktemp("corpus"), ROWS[:200], doc_labels),
        )
        for doc_labels in (TOXIC_LABELS, flipped_labels)
    )
    assert_rows(baseline_df, to_tuples(flipped_df))


def test_stronger_l1_penalty_yields_sparser_weights():
    examples = pa.Table.from_pylist(
        [dict(doc_id=n, text=t, toxic=TOXIC_LABELS[n]) for n, t in ROWS[:300]]
    )
    weak_l1_count, strong_l1_count = (
        len(learn_weights(examples, FtrlParams(l1=l1))) for l1 in (0.01, 5)
    )
    assert 0 < strong_l1_count < weak_l1_count / 20


def test_empty_training_set_yields_zero_scores(spark):
    model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert (
        model.score(documents(spark, EDGE_CASE_ROWS)).agg(F.max("score")).first()[0]
        == 0
    )
