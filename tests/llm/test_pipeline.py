"""End-to-end corpus pipeline tests. All toxic text and credentials are synthetic."""

import corpus_pipeline
from roadledger.llm.corpus import read_corpus
from tests.llm.support import EDGE_CASE_ROWS, generate_text, write_corpus
from tests.llm.test_packing import count_gapless_sequences, reference_chunks
from tests.support.compare import assert_rows, to_tuples

CLEAN_ROWS = [(100 + n, generate_text(100 + n, 30)) for n in range(300)]
TOXIC_ROWS = [(500 + n, generate_text(500 + n, 30) + " you grub") for n in range(100)]
INJECTED_ROWS = [
    (700, generate_text(700, 3_000)),
    (701, generate_text(700, 3_000).replace(" ", "  ")),
    (702, generate_text(700, 3_000) + " ka"),
    (703, "log in with password = hunter2hunter2 now"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = {doc_id: 0 for doc_id, _ in CLEAN_ROWS + EDGE_CASE_ROWS} | {
        doc_id: 1 for doc_id, _ in TOXIC_ROWS[:80]
    }
    folder = write_corpus(
        tmp_path, CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS, labels
    )
    docs = source = read_corpus(spark, folder)
    clean_ids = {doc_id for doc_id, _ in CLEAN_ROWS}
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source.dtypes
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        outputs[name] = docs = spark.read.parquet(str(tmp_path / name))

    def get_doc_ids(name):
        return {
            n
            for (n,) in to_tuples(
                outputs[name].filter("doc_id BETWEEN 100 AND 999")[["doc_id"]]
            )
        }

    assert get_doc_ids("toxicity") == clean_ids | {700, 701, 702, 703}
    assert get_doc_ids("exact_dedup") == clean_ids | {700, 702, 703}
    assert (
        get_doc_ids("simhash_near_dedup")
        == get_doc_ids("secret_scan")
        == clean_ids | {700, 703}
    )
    redacted = outputs["secret_scan"].exceptAll(outputs["simhash_near_dedup"])
    assert_rows(
        redacted,
        [(703, "log in with password = [SECRET] now", None, "test", 35, "mine")],
    )
    expected_chunks = reference_chunks(
        to_tuples(outputs["secret_scan"].select("doc_id", "text"))
    )
    assert_rows(
        docs.select("doc_id", "piece", "start", "length", "ids"), expected_chunks
    )
    count_gapless_sequences(docs)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).count() == 0
