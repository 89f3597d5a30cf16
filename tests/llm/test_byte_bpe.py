import base64
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from roadledger.llm.byte_bpe import ByteBpe, TokenizerCodec, build_tokenizer_json
from roadledger.llm.queries import token_digests
from tests.llm.support import EDGE_CASE_ROWS, documents, table_rows
from tests.support.compare import assert_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000asé’漢😀1.'",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks_file():
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def plain_encode(ranks_file):
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks_file):
    return TokenizerCodec(build_tokenizer_json(ranks_file), match_special_tokens=False)


@pytest.fixture(scope="module")
def tokenizer(spark, ranks_file):
    return ByteBpe.from_ranks(spark, ranks_file)


def test_token_digests_match_tiktoken_and_round_trip(spark, sample_dir, plain_encode):
    expected = []
    for doc_id, text in table_rows(sample_dir):
        ids = np.array(plain_encode(text), "<u4")
        digests = [sha256(content).hexdigest() for content in (ids, text.encode())]
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert_rows(token_digests(spark, sample_dir), expected)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_preserves_token_ids(codec, plain_encode, texts):
    ids = codec.encode_with_offsets(pa.array(texts)).field("ids")
    assert ids.to_pylist() == [plain_encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_offsets_match_huggingface(spark, tokenizer, ranks_file, as_if_large):
    hf_tokenizer = Tokenizer.from_file(str(ranks_file.with_suffix(".json")))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        encoding = hf_tokenizer.encode(text or "")
        starts, ends = ([span[i] for span in encoding.offsets] for i in (0, 1))
        expected.append((doc_id, encoding.ids, starts, ends, text or ""))
    encoded = tokenizer.encode(documents(spark, EDGE_CASE_ROWS))
    decoded = tokenizer.decode(col("tokens.ids"))
    assert_rows(encoded.select("doc_id", "tokens.*", decoded), expected)


def test_decode_replaces_truncated_utf8_character(spark, tokenizer, plain_encode):
    ids = plain_encode("ok😀")
    ids_df = spark.createDataFrame(
        [(ids,), (ids[:-1],), (None,), ([None],)], "ids array<int>"
    )
    decoded = ids_df.select(tokenizer.decode(col("ids")))
    assert_rows(decoded, [("ok😀",), ("ok\ufffd",), ("",), ("",)])


def test_rejects_unknown_ids_and_unsupported_tokenizers(spark, codec, ranks_file):
    with pytest.raises(ValueError, match="between 0 and 50255"):
        codec.decode(pa.array([[50_256]]))
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(spark, ranks_file.with_name("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.encode(documents(spark, [])).collect() == []
