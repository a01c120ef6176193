"""Tests for token counts against a greedy reference implementation, and for token file round trips."""

from __future__ import annotations

import base64
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from freightpaths.llm import encoding
from freightpaths.llm.support.words import Words
from freightpaths.llm.token_counts import (
    WordPieceAutomaton,
    count_tokens,
    read_vocabulary,
)
from freightpaths.llm.token_files import (
    TokenFileFormat,
    from_planes,
    read_documents,
    read_range,
    to_planes,
    write_token_files,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    get_tokenizer_path,
)
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame


def count_greedy_tokens(word: bytes, pieces: set[bytes], max_piece_len: int = 0) -> int:
    remaining, count, max_piece_len = (
        b" " + word,
        0,
        max_piece_len or max(map(len, pieces), default=0),
    )
    while remaining:
        length = next(
            (
                length
                for length in range(min(len(remaining), max_piece_len), 0, -1)
                if remaining[:length] in pieces
            ),
            0,
        )
        if not length:
            return 0
        remaining, count = remaining[length:], count + 1
    return count


@settings(deadline=None, max_examples=300)
@given(
    st.sets(
        st.builds(
            str.__add__,
            st.sampled_from(["", " "]),
            st.text("abé", min_size=1, max_size=4),
        ),
        max_size=30,
    ),
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=8),
    st.sampled_from([1, 20]),
)
def test_automaton_counts_match_greedy_reference(vocabulary, words, repeats):
    pieces = {piece.encode() for piece in vocabulary}
    counts = WordPieceAutomaton.of(pieces).count(
        Words.of(pa.array([" ".join(words * repeats)]))
    )
    assert (
        counts.tolist()
        == [count_greedy_tokens(word.encode(), pieces) for word in words] * repeats
    )


def test_text_without_spaces_is_counted_in_vectorized_segments(monkeypatch):
    rng = random.Random(4)
    pieces = set(read_vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken"))) - {
        b"\x01"
    }
    chinese = "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(8000))
    words = [
        chinese,
        "short",
        base64.b64encode(rng.randbytes(20_000)).decode(),
        f"{chinese}\x01{chinese}",
    ]
    fallback_lengths = []
    original_finish = WordPieceAutomaton._finish
    monkeypatch.setattr(
        WordPieceAutomaton,
        "_finish",
        lambda *args: fallback_lengths.append(len(args[1])) or original_finish(*args),
    )
    counts = WordPieceAutomaton.of(pieces).count(
        Words.of(pa.array([" ".join(words)]), lower=False)
    )
    assert counts.tolist() == [
        count_greedy_tokens(word.encode(), pieces) for word in words
    ]
    assert counts[-1] == 0 and sum(fallback_lengths) < 1000


def test_unsplittable_text_computes_each_transition_once(monkeypatch):
    rng = random.Random(5)
    pieces = set(read_vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken")))
    dna_sequences = ["".join(rng.choices("ACGT", k=2000)) for _ in range(20)]
    words = ["a" * 30_001, "short", "-" * 9000, "ha" * 5000, *dna_sequences]
    transitions = []
    original_move = WordPieceAutomaton._move
    monkeypatch.setattr(
        WordPieceAutomaton,
        "_move",
        lambda *args: transitions.append(args[1:]) or original_move(*args),
    )
    counts = WordPieceAutomaton.of(pieces).count(
        Words.of(pa.array([" ".join(words)]), lower=False)
    )
    assert counts.tolist() == [
        count_greedy_tokens(word.encode(), pieces, 128) for word in words
    ]
    assert 0 < len(transitions) == len(set(transitions)) < 1000

    pair_counts = WordPieceAutomaton.of([b" ", b"aa"]).count(
        Words.of(pa.array(["a" * 4000, "a" * 4001]))
    )
    assert pair_counts.tolist() == [2001, 0]


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    rng = random.Random(2)
    stems = {
        *"abcdefg",
        *(word[: rng.randint(2, 5)] for word in generate_random_words(rng, 900)),
    }
    vocabulary = [
        "[UNK]",
        *sorted(stems),
        *(f"##{stem}" for stem in sorted(stems) if len(stem) != 3),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary))
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: i for i, piece in enumerate(vocabulary)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = [" ".join(generate_random_words(rng, count)) for count in range(60)]

    counts_df = count_tokens(
        create_documents_df(spark, texts),
        WordPieceAutomaton.of(read_vocabulary(tmp_path / "vocab.txt")),
    )
    encoded = [tokenizer.encode(text).ids for text in texts]
    assert collect_sorted_rows(counts_df.drop("text")) == [
        (doc_id, doc_id, len(ids), ids.count(0)) for doc_id, ids in enumerate(encoded)
    ]


def test_counts_edge_case_texts_with_real_vocabulary(spark):
    pieces = set(read_vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken")))
    automaton = WordPieceAutomaton.of(pieces)
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'old' AS n_tokens", "1 AS found"
    )
    expected = [
        sum(count_greedy_tokens(word, pieces) for word in (text or "").encode().split())
        for text in EDGE_CASE_TEXTS
    ]
    counts_df = count_tokens(docs_df, automaton).select("doc_id", "n_tokens", "found")
    assert collect_sorted_rows(counts_df) == [
        (doc_id, count, 1) for doc_id, count in enumerate(expected)
    ]
    assert collect_sorted_rows(count_tokens(docs_df.limit(0), automaton)) == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 20_000)
    rng = random.Random(4)
    tokenizer_json = get_tokenizer_path(name).read_text("utf-8")
    fragments = [
        *"   \n\t \u0085 　aé日.1'",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "🙂",
    ]
    encoder = encoding.Encoder(tokenizer_json, "<u2")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(5):
        texts = [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 30)))
                for _ in range(300)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected
    assert encoder.encode(pa.array([None, ""], pa.string()))[1].tolist() == [0, 0, 0]


@pytest.mark.parametrize(
    ("dtype", "planes", "count"),
    [("<u2", "byte", 2), ("<u4", "byte", 4), ("<u4", "bit", 32)],
)
def test_to_planes_transposes_block_and_round_trips(dtype, planes, count):
    ids = np.random.default_rng(0).integers(np.iinfo(dtype).max, size=1001, dtype=dtype)
    transposed = to_planes(ids, planes)
    assert len(transposed) == count
    assert (
        transposed[0].tolist()
        == (ids & 255 if planes == "byte" else np.packbits(ids & 1)).tolist()
    )
    assert from_planes(transposed, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_file_round_trip_preserves_ids_and_order(spark, tmp_path, planes):
    rng = random.Random(6)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_random_words(rng, rng.randint(0, 90))) for _ in range(40)),
    ]
    rows = [
        (None, "no id"),
        (-7, "twice"),
        (-7, "twice"),
        *((i << 33, text) for i, text in enumerate(texts)),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    output_dir = str(tmp_path / "ids")
    expected = [[*tokenizer.encode(text or "").ids, 0] for _, text in rows]
    docs_df = (
        frame(spark, DOCUMENTS_SCHEMA, *reversed(rows))
        .selectExpr("*", "1 AS shard")
        .repartition(3)
    )
    write_token_files(
        docs_df,
        output_dir,
        tokenizer_path,
        layout=TokenFileFormat(block_ids=64, planes=planes, shard_bytes=8000),
    )

    actual_rows = read_documents(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual_rows] == expected
    assert [row.start + row.n_tokens for row in actual_rows] == list(
        accumulate(map(len, expected))
    )

    index = pq.read_table(f"{output_dir}/index").to_pandas()
    assert index.shard.nunique() > 1
    assert (index.n_ids < 64).sum() <= index.shard.nunique()
    range_bytes = b"".join(
        ids for _, ids in collect_sorted_rows(read_range(spark, output_dir, 100, 5000))
    )
    assert np.frombuffer(range_bytes, "<u4").tolist() == sum(expected, [])[100:5000]


def test_long_document_round_trips_across_multiple_blocks(spark, tmp_path):
    text = " ".join(generate_random_words(random.Random(5), 70_000))
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    write_token_files(create_documents_df(spark, [text]), str(tmp_path), tokenizer_path)
    ids = np.frombuffer(
        read_documents(spark, str(tmp_path)).first().ids, "<u4"
    ).tolist()
    assert ids == [
        *Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids,
        0,
    ]
    assert len(ids) > 3 * TokenFileFormat().block_ids


def test_empty_corpus_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path / "ids"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    assert read_documents(spark, str(tmp_path / "ids")).count() == 0
    assert read_range(spark, str(tmp_path / "ids"), 0, 10).count() == 0


def test_chunk_checksum_mismatch_raises(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, ["some text"]),
        str(tmp_path / "ids"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    # Simulate corruption by copying the files with an incorrect checksum.
    chunks, index = (
        pq.read_table(tmp_path / "ids" / name) for name in ("chunks", "index")
    )
    pq.write_table(
        chunks.drop_columns("crc32").append_column("crc32", pc.add(chunks["crc32"], 1)),
        tmp_path / "chunks",
    )
    pq.write_table(index, tmp_path / "index")
    with pytest.raises(PythonException, match="damaged"):
        read_documents(spark, str(tmp_path)).collect()
