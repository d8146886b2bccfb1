import hashlib
import json
import os
import random
import string
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import collect_sorted, prose, create_texts_df
from trunkwatch.llm import queries
from trunkwatch.llm.bpe import Vocabulary, decode_ids, encode_texts

EDGE_CASE_FRAGMENTS = [
    *" \n\t' 　\x1c\x85́ΣİßéА漢😀\x00",
    "  ",
    "'s",
    "the",
    "ing",
    "12",
    "<|endoftext|>",
    "</w>",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return Vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_long_words_match_reference_tokenizer(both):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    runs = ["a" * length for length in (63, 64, 65, 66, 30_001)]
    assert_matches_reference_tokenizer(
        both,
        [*runs, letters, prose(1, 3000).replace(" ", ""), "漢字😀" * 3000, "=" * 5000],
    )


def test_tokens_never_span_a_split_boundary(both):
    vocabulary, reference = both
    special_tokens = {
        token.content for token in reference.get_added_tokens_decoder().values()
    }
    for token in reference.get_vocab().keys() - special_tokens:
        token_bytes = list(vocabulary._as_bytes(token.removesuffix("</w>")))
        assert vocabulary._may_join[token_bytes[:-1], token_bytes[1:]].all()
    assert vocabulary._may_join.mean() < 0.1


def test_byte_level_vocabulary_round_trips_edge_case_and_long_texts(spark):
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    texts = [None, "", "".join(EDGE_CASE_FRAGMENTS), prose(1, 300_000)]
    rows = collect_sorted(
        decode_ids(encode_texts(create_texts_df(spark, texts), vocabulary), vocabulary)
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.n_tokens for row in rows] == [len(row.token_ids) for row in rows]


def test_handles_duplicate_rows_column_collisions_unknown_ids_and_empty_input(spark):
    vocabulary = queries.load_vocabulary()
    df = spark.createDataFrame(
        [(None, "The", "old")] * 2, "doc_id long, text string, n_tokens string"
    )
    assert (
        list(map(tuple, encode_texts(df, vocabulary).collect()))
        == [(None, "The", 1, [518])] * 2
    )
    ids_df = spark.createDataFrame(
        [(None,), ([-1, 518, None, 10**9, 518],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, vocabulary).collect()] == [
        "",
        "the</w> the</w>",
    ]
    assert decode_ids(encode_texts(df.limit(0), vocabulary), vocabulary).count() == 0


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="always merges"):
        Vocabulary(str(tmp_path / "random.json"))


def test_sample_document_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for document in collect_sorted(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ):
        ids = reference.encode(document.text, add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                document.doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert (
        list(map(tuple, collect_sorted(queries.token_round_trips(spark, sample_dir))))
        == expected
    )
