"""Test streaming BPE against the `tokenizers` library, and its lookahead against brute force."""

import json
import random
from itertools import accumulate, product

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casetally.llm.bpe import TokenizerFile, decode_ids, encode_texts
from casetally.llm.transducer import Decoder, Encoder, MergeList
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_prose
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    *"'' \n\t\r\xa0\x1c\x85\u3000!?srevl7é中😀",
    "  ",
    "<|endoftext|>",
    "<|end",
    "the",
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 7]))


@pytest.fixture(scope="module")
def merges(spark):
    return TokenizerFile(spark).merges


@pytest.fixture(scope="module")
def library(spark):
    return Tokenizer.from_str(TokenizerFile(spark).content)


def feed_in_chunks(transducer, items, chunk_size: int) -> list:
    outputs = [
        transducer.feed(items[i : i + chunk_size])
        for i in range(0, len(items), chunk_size)
    ]
    return [*outputs, transducer.feed(items[:0], final=True)]


@settings(max_examples=400, deadline=None)
@given(runs=st.lists(RUNS, min_size=5, max_size=40), size=st.integers(1, 9))
def test_token_ids_match_library_for_any_chunk_size(merges, library, runs, size):
    text = "".join(fragment * n_repeats for fragment, n_repeats in runs)
    ids = sum(feed_in_chunks(Encoder(merges), text, size), [])
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert "".join(feed_in_chunks(Decoder(merges), ids, size)) == text


def test_pretokenisation_matches_library_for_all_letters_and_digits(merges, library):
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after alphanumerics.
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    for offset in range(0, len(characters), 500):
        text = "".join(
            f"{character}'s " for character in characters[offset : offset + 500]
        )
        assert Encoder(merges).feed(text, final=True) == library.encode(text).ids


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_invalid_utf8_decoding_matches_library(merges, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert "".join(feed_in_chunks(Decoder(merges), ids, 1)) == expected


@pytest.mark.parametrize("alphabet", ["a", "etaoinsh", "-=", " \n", "ÃÂ", "0123456789"])
def test_long_word_is_streamed_with_bounded_buffer(merges, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=10_000))
    encoder, ids = Encoder(merges), []
    for offset in range(0, len(text), 100):
        ids += encoder.feed(text[offset : offset + 100])
        assert encoder.held <= merges.lookahead + 128 + 16
    assert ids + encoder.feed("", final=True) == library.encode(text).ids


@pytest.mark.parametrize("seed", range(12))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    pairs = []
    while len(pairs) < 2 + seed % 4:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            pairs.append((left, right))
            tokens.append(left + right)
    vocab = [bytes([byte]) for byte in range(256)] + tokens[2:]
    merge_list = MergeList(
        {token: token_id for token_id, token in enumerate(vocab)}, pairs, {}
    )
    for text in map(bytes, product(b"ab", repeat=10)):
        full_ids = merge_list.merge(text)
        for prefix_len in range(merge_list.lookahead, len(text)):
            prefix_ids = merge_list.merge(text[:prefix_len])
            end_offsets = accumulate(len(vocab[token_id]) for token_id in prefix_ids)
            n_stable = sum(
                end <= prefix_len - merge_list.lookahead for end in end_offsets
            )
            assert prefix_ids[:n_stable] == full_ids[:n_stable]


def test_rejects_unsupported_tokenizer_configs(spark):
    config = json.loads(TokenizerFile(spark).content)
    with pytest.raises(ValueError, match="plain byte-level"):
        MergeList.from_json(json.dumps({**config, "normalizer": {"type": "Lowercase"}}))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="earlier ones"):
        MergeList.from_json(json.dumps(config))


def test_text_column_round_trips(spark, library, tmp_path):
    library.save(str(tmp_path / "own.json"))
    tokenizer = TokenizerFile(spark, (tmp_path / "own.json").as_uri())
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(random.Random(1), 9_000),
        "x" * 4_090 + "<|endoftext|> y",
    ]
    encoded_df = encode_texts(
        make_documents(spark, texts).withColumnRenamed("doc_id", "n"), tokenizer
    )
    rows = decode_ids(encoded_df, tokenizer).orderBy("n").collect()
    assert [row.token_ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_handles_null_ids_and_column_name_collisions(spark):
    tokenizer = TokenizerFile(spark)
    df = make_df(
        spark, "text STRING, token_ids ARRAY<INT>, decoded INT", [("b", [64, None]), ()]
    )
    assert collect_sorted_rows(decode_ids(df, tokenizer), "decoded") == [("",), ("a",)]
    assert collect_sorted_rows(encode_texts(df, tokenizer, decode=True), "decoded") == [
        ("",),
        ("b",),
    ]
