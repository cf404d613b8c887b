"""Tests for tokenization and token files, using the tokenizers library as the reference."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, configured, values
from voltrail.llm import tokens
from voltrail.llm.token_files import (
    SEQUENCES_PER_BATCH,
    TokenFile,
    read_token_files,
    write_token_files,
)
from voltrail.llm.tokens import Vocabulary

EDGE_CASE_STRINGS = [
    *"a B J s t re ll word Word 7 . , ' ! | < > É é à í ª ǅ ʼ Σ ς İ ß 中 😀 ²".split(),
    *("\0", "\1", "\x1c", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"),
    *" \n\t\x85\N{NO-BREAK SPACE}\N{COMBINING CARON}\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}",
]
ROWS = [*((n * 7 % 300, prose(n, n)) for n in range(300)), *EDGE_CASE_ROWS]
SEQUENCE_LENGTH = 16


def encode_to_lists(vocabulary, texts):
    ids, bounds = vocabulary.encode([text.encode() for text in texts])
    return [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert encode_to_lists(vocabulary, texts) == list(map(plain_ids, texts))


def test_word_cache_handles_collisions_shared_prefixes_and_eviction(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_N_SLOTS", 8)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 9_000)
    monkeypatch.setattr(tokens, "_encoder", cache(tokens._encoder.__wrapped__))
    shared_prefix_words = " ".join(
        "ab" * 10 + "c" * n + suffix
        for n in range(6)
        for suffix in ("", "x", "y", "\0")
    )
    for text in (f"{prose(50, n % 2)} {shared_prefix_words}" for n in range(8)):
        assert encode_to_lists(vocabulary, [text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    byte_bpe_vocab = Vocabulary.load("byte_bpe_50k.json", end_id=50_256)
    texts = ["Two  spaces, and Capitals.\n", ""]
    tokenizer = Tokenizer.from_str(byte_bpe_vocab.definition)
    assert encode_to_lists(byte_bpe_vocab, texts) == [
        [*tokenizer.encode(text).ids, 50_256] for text in texts
    ]


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    """Write token files and return their directory and file names, ordered by start offset."""
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            documents(spark, ROWS),
            str(output_dir),
            vocabulary,
            SEQUENCE_LENGTH,
            pad_id=7,
        )
    return output_dir, [name for _, name in values(manifest, "start", "file")]


def test_documents_round_trip_in_doc_id_order(spark, written, plain_ids):
    output_dir, file_names = written
    (output_dir / "part-000000-lost.arrow").write_bytes(
        b"what a lost task left behind, made up for the test"
    )
    rows = values(read_token_files(spark, str(output_dir)), "start", "doc_id", "ids")
    stored_docs = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in rows
    ]
    assert_same_rows(stored_docs, ((doc_id, plain_ids(text)) for doc_id, text in ROWS))
    assert [start for start, *_ in rows] == np.cumsum(
        [0, *(len(ids) for _, ids in stored_docs[:-1])]
    ).tolist()
    assert [doc_id for doc_id, _ in stored_docs] == [
        None,
        None,
        *sorted(key for key, _ in ROWS if key is not None),
    ]
    assert len(file_names) > 1


def test_sequences_are_zero_copy_views(spark, written):
    output_dir, file_names = written
    token_bytes = b"".join(
        ids
        for _, ids in values(read_token_files(spark, str(output_dir)), "start", "ids")
    )
    files = [TokenFile(str(output_dir / name)) for name in file_names]
    allocated_before = pa.total_allocated_bytes()
    sequences = [file[n] for file in files for n in range(len(file))]
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and max(map(len, files)) > SEQUENCES_PER_BATCH
    )

    ids = np.stack([seq_ids for seq_ids, _ in sequences])
    masks = np.array([mask.to_pylist() for _, mask in sequences])
    assert ids.shape[1] == SEQUENCE_LENGTH and ids.dtype == np.uint16
    assert ids[masks].astype("<u4").tobytes() == token_bytes and set(ids[~masks]) == {7}
    with pytest.raises(IndexError):
        files[0][len(files[0])]


def test_write_refuses_to_overwrite_existing_output(spark, written, vocabulary):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(written[0]), vocabulary)


@pytest.mark.parametrize(
    "n_rows", [0, 2 * SEQUENCES_PER_BATCH], ids=["no rows", "just one batch"]
)
def test_empty_texts_round_trip_when_end_id_exceeds_uint16(
    spark, vocabulary, tmp_path, n_rows
):
    wide_vocab = Vocabulary(vocabulary.definition, end_id=70_000)
    write_token_files(
        documents(spark, ((n, "") for n in range(n_rows))),
        str(tmp_path),
        wide_vocab,
        sequence_length=2,
    )
    end_id_bytes = wide_vocab.end_id.to_bytes(4, "little")
    assert values(read_token_files(spark, str(tmp_path))) == [
        (n, n, end_id_bytes) for n in range(n_rows)
    ]
