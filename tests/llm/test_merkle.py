import re
from hashlib import sha256

from roadledger.llm.merkle import fingerprint_texts, diff_paragraphs
from tests.llm.support import EDGE_CASE_ROWS, documents, physical_plan, generate_text
from tests.support.compare import assert_rows, to_tuples

WHITESPACE_CASES = [
    "a\nb",
    "a\n\nb",
    "a\r\nb",
    "a\nb\n",
    "\na\nb",
    "b\na",
    "ab",
    "\n",
    "x\n" * 30_000,
]


def reference_merkle_root(text):
    def digest(content):
        return sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph, line_breaks in re.findall(
        r"(?=.)([^\r\n]*)([\r\n]*)", text or "", re.DOTALL
    ):
        leaf_hash = digest("P" + paragraph)
        sections[-1] += leaf_hash + line_breaks
        if leaf_hash[0] in "01" or line_breaks.count("\n") > 1:
            sections.append("")
    return digest(
        "D" + "".join(digest("S" + section) for section in sections if section)
    )


def versions(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "doc_id long, text string, new string")


def test_merkle_roots_match_reference_without_collisions(spark):
    rows = EDGE_CASE_ROWS + list(enumerate(WHITESPACE_CASES))
    result = fingerprint_texts(documents(spark, rows)).select(
        "doc_id", "fingerprint", "row"
    )
    assert_rows(
        result, [(doc_id, reference_merkle_root(text), "row") for doc_id, text in rows]
    )
    assert len({reference_merkle_root(text) for _, text in rows}) == len(
        {text or "" for _, text in rows}
    )


def test_similarity_is_length_weighted_paragraph_overlap(spark):
    long_text = "\n".join(map(str, range(10_000, 40_000)))
    cases = {
        (None, ""): 1.0,
        ("abc", None): 0.0,
        ("abc", "abd"): 0.0,
        ("abc\nde", "abc\nde"): 1.0,
        ("abc\nde", "abc"): 4 / 7,
        ("abc\nde", "x\nde\ny"): 3 / 11,
        (long_text, long_text[: len(long_text) // 2]): 0.5,
    }
    result = fingerprint_texts(versions(spark, cases), ["new"])
    assert not re.search("EvalPython|Arrow|Exchange", physical_plan(result))
    expected = [
        (reference_merkle_root(new), similarity)
        for (_, new), similarity in cases.items()
    ]
    assert_rows(result.select("new_fingerprint", "near_new"), expected)


def test_similarity_counts_unchanged_sentences_in_edited_paragraph(spark):
    first, second, third = (f"This is sentence {n}." for n in range(3))
    cases = {
        (f"{first} {second}", f"{first} {third}"): 1 / 3,
        (f"{first} {second}", f"{second}\n{first}"): 1.0,
        (f"{first} {second} {third}", f"{second} {third}"): 2 / 3,
        (" ", "\n"): 0.0,
    }
    result = fingerprint_texts(versions(spark, cases), ["new"])
    assert_rows(result.select("doc_id", "near_new"), enumerate(cases.values()))


def test_diff_reports_offsets_of_added_and_removed_paragraphs(spark):
    lines = [f"😀{n} " + generate_text(n, 6).replace("\n", " ") for n in range(300)]
    edited = [
        *lines[:10],
        "inserted",
        *lines[10:100],
        "rewritten",
        *lines[101:250],
        *lines[251:],
    ]
    pairs = [
        ("\n".join(lines), "\n".join(edited)),
        ("same", "same"),
        (None, "a"),
        ("a", "a\na"),
    ]
    actual = [
        (doc_id, change, pairs[doc_id][change == "added"][start:end])
        for doc_id, change, start, end in to_tuples(
            diff_paragraphs(versions(spark, pairs), "text", "new")
        )
    ]
    assert sorted(actual) == [
        (0, "added", "inserted"),
        (0, "added", "rewritten"),
        (0, "removed", lines[100]),
        (0, "removed", lines[250]),
        (2, "added", "a"),
        (3, "added", "a"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(versions(spark, []), ["new"]).count() == 0
    assert diff_paragraphs(versions(spark, []), "text", "new").count() == 0
