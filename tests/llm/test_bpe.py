import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import bpe
from tests.llm.corpora import documents, numbered_documents, random_text

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "it's  they'RE 'll''d\t x \n",
        "\x00\x1c\x85 　▁",
        "<unk> <|endoftext|> <s>",
    ),
    *(
        "Größe 1234 ٣½ 製薬 \U0001f48a é ﬁ",
        "a" * 20_000,
        random_text(random.Random(0), 500_000),
    ),
]


@pytest.fixture(scope="module")
def codec(tokenizer):
    return bpe.Codec(tokenizer)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text() | st.text("' \n strevmld1!é"), min_size=1, max_size=6))
def test_encoding_matches_tiktoken_and_round_trips(codec, encoding, texts):
    data = pa.array(texts).cast(pa.binary())
    token_ids = codec.encode(data)
    assert token_ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids) == data


def test_edge_case_rows_round_trip(spark, tokenizer, encoding):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (2, " "), (None, "no id")])
    decoded_rows = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    round_trip_rows = bpe.round_trip(docs_df, tokenizer).collect()
    assert len(decoded_rows) == len(EDGE_CASE_TEXTS) + 2
    for row, packed_row in zip(decoded_rows, round_trip_rows, strict=True):
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert packed_row.packed_ids == struct.pack(
            f"<{len(row.token_ids)}I", *row.token_ids
        )
        assert row.decoded == packed_row.decoded == (row.text or "").encode()
    assert bpe.round_trip(numbered_documents(spark, []), tokenizer).collect() == []


def test_invalid_input_decodes_to_replacement_characters(
    spark, tokenizer, codec, encoding
):
    [valid_id] = encoding.encode_ordinary("a")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([valid_id, None, -1, 10**6],)], "token_ids array<int>"
    )
    assert [
        row.decoded.decode() for row in bpe.decode(ids_df, tokenizer).collect()
    ] == ["", "", "a" + "�" * 3]
    assert codec.decode(codec.encode(pa.array([b"a\xff"]))).to_pylist() == [
        "a�".encode()
    ]


def test_lower_ranks_merge_first_and_exact_vocabulary_matches_skip_merging(monkeypatch):
    monkeypatch.setattr(bpe, "_MOST_REMEMBERED", 0)
    codec = bpe.Codec(
        bpe.Tokenizer.from_tokens([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"])
    )
    expected = [[97, 256], [258, 97], [259], [120, 121, 122, 122]]
    for _ in range(2):
        assert (
            codec.encode(pa.array([b"abc", b"aaa", b"xyz", b"xyzz"])).to_pylist()
            == expected
        )


def test_rejects_incomplete_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer.from_tokens(SINGLE_BYTES[1:])
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gap"):
        bpe.Tokenizer.from_rank_file(tmp_path / "ranks")
