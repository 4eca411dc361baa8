"""Tests for bit-packed token files: lossless round trips, file size and random access."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    unpack_token_ids,
    make_reference_encoder,
)
from tests.support import records, to_sorted_tuples
from tickstrata.llm import queries
from tickstrata.llm.bit_packing import (
    PackedFile,
    pack_bits,
    read_index,
    unpack_bits,
    with_token_ids,
    write_tokens,
)
from tickstrata.llm.tokenizer import Encoding


@pytest.fixture(scope="module")
def store(spark, word_encoding, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens")
    write_tokens(
        documents(spark, make_edge_case_rows()),
        str(store_dir),
        word_encoding,
        block_tokens=101,
        file_tokens=700,
    )
    return store_dir


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_bits_round_trips_at_every_bit_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 99), [0, 2**bits - 1]
    )
    packed = pack_bits(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << i * bits for i, token_id in enumerate(ids)
    )
    assert (
        len(packed) == -(-101 * bits // 8)
        and unpack_bits(packed, bits, 101).tolist() == ids.tolist()
    )
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(ids + 1, bits)


def test_documents_round_trip_in_doc_id_order(spark, store, word_encoding):
    stored = records(with_token_ids(read_index(spark, str(store))).orderBy("start"))
    encode = make_reference_encoder(word_encoding)
    assert Counter(
        (row["doc_id"], *unpack_token_ids(row["ids"])) for row in stored
    ) == Counter((doc_id, *encode(text)) for doc_id, text in make_edge_case_rows())
    doc_ids = [row["doc_id"] for row in stored]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row["start"] for row in stored] == [
        0,
        *accumulate(row["n_tokens"] for row in stored),
    ][:-1]
    files = [
        PackedFile(pa.BufferReader(file.read_bytes()))
        for file in sorted(store.glob("*.tok"))
    ]
    assert len(files) > 5 and {file.bits for file in files} == {16}
    assert b"".join(file.read(0, file.tokens).tobytes() for file in files) == b"".join(
        row["ids"] for row in stored
    )


def test_supports_random_access_to_token_ranges(spark, store):
    longest_df = read_index(spark, str(store)).orderBy(F.desc("n_tokens")).limit(1)
    (full_doc,) = records(with_token_ids(longest_df))
    range_df = longest_df.withColumns(
        {"position": F.col("position") + 5000, "n_tokens": F.lit(250).cast("long")}
    )
    assert (
        unpack_token_ids(with_token_ids(range_df).first().ids)
        == unpack_token_ids(full_doc["ids"])[5000:5250]
    )


def test_small_vocabulary_uses_fewer_bits(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate("?abcd")}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    write_tokens(
        documents(spark, [(1, "a b d x " * 2000)]),
        str(tmp_path),
        Encoding(tokenizer.to_str(), end_id=5),
    )
    (file,) = tmp_path.glob("*.tok")
    assert 3000 < file.stat().st_size < 3050
    assert unpack_token_ids(
        with_token_ids(read_index(spark, str(tmp_path))).first().ids
    ) == [1, 2, 4, 0] * 2000 + [5]


def test_truncated_file_and_out_of_range_read_raise(store):
    content = next(store.glob("*.tok")).read_bytes()
    with pytest.raises(ValueError, match="not a complete file"):
        PackedFile(pa.BufferReader(content[:-1]))
    file = PackedFile(pa.BufferReader(content))
    with pytest.raises(IndexError):
        file.read(file.tokens - 1, 2)


def test_empty_input_writes_empty_store_that_rejects_overwrite(
    spark, word_encoding, tmp_path
):
    write_tokens(documents(spark, []), str(tmp_path), word_encoding)
    assert with_token_ids(read_index(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, [(1, "a")]), str(tmp_path), word_encoding)


def test_sample_corpus_matches_reference_encoder(
    spark, sample_dir, sample_documents, word_encoding
):
    expected = []
    start = 0
    encode = make_reference_encoder(word_encoding)
    for doc_id in sorted(sample_documents):
        ids = np.array(encode(sample_documents[doc_id]["text"]), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(to_sorted_tuples(queries.bit_packed_tokens(spark, sample_dir)))
        == expected
    )
