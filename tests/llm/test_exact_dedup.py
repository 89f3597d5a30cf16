import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from roadledger.llm import exact_dedup
from roadledger.llm.queries import exact_copy_groups
from roadledger.plans.statements import load_job_sql
from tests.llm.support import EDGE_CASE_ROWS, documents, min_doc_id, generate_text
from tests.support.compare import assert_rows, to_tuples

HOT_KEY_ROWS = [
    (1000 - n, "many" + " \n"[n % 2] * (1 + n % 3) + "copies") for n in range(150)
]
ROWS = (
    EDGE_CASE_ROWS
    + HOT_KEY_ROWS
    + [
        (2000 + n, "a long common opening " + generate_text(n % 70, 9))
        for n in range(99)
    ]
)


def groups_by_digest(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[sha256(normalized.encode()).hexdigest()].append(doc_id)
    return groups


def test_merges_duplicate_groups_across_batches_and_partitions(spark, as_if_large):
    groups = groups_by_digest(ROWS)
    expected = [
        (doc_id, min_doc_id(ids), len(ids), index == ids.index(min_doc_id(ids)), digest)
        for digest, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]
    assert_rows(
        exact_dedup.find_exact_duplicates(documents(spark, ROWS)).drop("text_hash"),
        expected,
    )


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped = exact_dedup.drop_exact_duplicates(docs)
    rows = to_tuples(deduped)
    assert deduped.dtypes == docs.dtypes and not Counter(rows) - Counter(
        to_tuples(docs)
    )
    expected = {
        digest: [min_doc_id(ids)] for digest, ids in groups_by_digest(ROWS).items()
    }
    assert groups_by_digest(row[:2] for row in rows) == expected


def test_sort_spreads_hot_key_across_partitions(spark, as_if_large):
    sorted_df = exact_dedup._sort_by_content(
        documents(spark, [(n, "same") for n in range(900)])
    )
    partition_sizes = Counter(to_tuples(sorted_df.select(spark_partition_id())))
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 450


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).count() == 0


def test_exact_copy_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(load_job_sql(exact_copy_groups)))
    result = exact_copy_groups(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_rows(result, to_tuples(expected))
