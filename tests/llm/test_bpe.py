import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.bpe import Codec, encode_documents
from millrace.llm.transducer import Transducer, compile_transducer
from millrace.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_column_mapping, assert_rows_equal

_EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "\n",
    "\u00a0",
    "\u0301",
    "<|endoftext|>",
    "Σ",
    "İ",
    "7",
    "aaa",
    "!",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def vocabulary(definition):
    return Vocabulary(definition)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def build_transducer(directory, entries):
    (directory / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(directory / "lexicon"))


@settings(deadline=None)
@given(data=st.data())
def test_transducer_lookup_matches_only_compiled_words(tmp_path_factory, data):
    word_strategy = st.lists(st.sampled_from(b"ab\0\xff"), max_size=5).map(bytes)
    entries = data.draw(
        st.dictionaries(word_strategy, st.lists(st.integers(0, 2), max_size=4))
    )
    queries = [*entries, *data.draw(st.lists(word_strategy))]
    lexicon = build_transducer(tmp_path_factory.mktemp("lexicon"), entries)
    is_known, ids = lexicon.look_up(pa.array(queries, pa.binary()))
    assert list(is_known) == [word in entries for word in queries]
    assert ids.to_pylist() == [entries[word] for word in queries if word in entries]


def test_transducer_shares_states_for_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert build_transducer(tmp_path, entries).n_arcs == len("wtb" "alk" "ed" "ing") + 1


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        )
    )
)
def test_bpe_merges_match_reference_tokenizer(vocabulary, library, words):
    token_ids = vocabulary.encode_words([word.encode() for word in words])
    assert token_ids.to_pylist() == [
        reference_token_ids(library, word) for word in words
    ]


def test_latin_character_encoding_matches_reference_tokenizer(vocabulary, library):
    words = [
        f"a{char}{char}1{char}!{char}'{char} {char}" for char in map(chr, range(0x380))
    ]
    token_ids = vocabulary.encode_words([word.encode() for word in words])
    assert token_ids.to_pylist() == [
        reference_token_ids(library, word) for word in words
    ]


@pytest.mark.parametrize(
    "form", ["{0}", " {0}", "{0} ", " A{0}{0}12{0}!?{0}é", "{0}½²{0}"]
)
def test_batch_pretokenization_matches_reference_tokenizer(vocabulary, library, form):
    words = [form.format(char) for char in map(chr, range(0x380))]
    token_ids = vocabulary.encode_words([word.encode() for word in words])
    assert token_ids.to_pylist() == [
        reference_token_ids(library, word) for word in words
    ]


def test_invalid_utf8_does_not_affect_adjacent_words(vocabulary, library):
    # Synthetic invalid UTF-8 sequences.
    words = [b" cut\xc3", b"\xa9rest", b"", b" Whole", b"\xc1\x81", b"\xff", b" "]
    expected = [
        reference_token_ids(library, word.decode(errors="replace")) for word in words
    ]
    assert vocabulary.encode_words(words).to_pylist() == expected


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_document_round_trip_matches_reference_tokenizer(
    spark, vocabulary, library, lexicon_words
):
    mixed_whitespace = "a  b \n c\u00a0 \u00a0d \u2003 e\n\n f  \u0301 ¡g …h "
    rows = with_edge_case_rows(
        [
            generate_text(1, 900),
            mixed_whitespace,
            generate_text(2, 900).replace(" ", ""),
            "=" * 4_001,
        ]
    )
    docs_df = documents(spark, rows)
    codec = Codec.for_corpus(docs_df, vocabulary, lexicon_words)
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert_rows_equal(
        docs_df.select("doc_id", codec.round_trip(F.col("text"))),
        [
            (doc_id, (tuple(ids), library.decode(ids, skip_special_tokens=False)))
            for doc_id, ids in expected
        ],
    )


def test_decoding_skips_unknown_ids(spark, vocabulary, library):
    cases = {None: "", (): "", (600, -1, None, 10**6, 127): library.decode([600, 127])}
    assert_column_mapping(
        spark, Codec(spark, vocabulary, []).decode, "array<int>", cases
    )


def test_encode_documents_preserves_extra_columns(spark, vocabulary, library):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "so so so"), (1, "so so so")])
    )
    ids = tuple(reference_token_ids(library, "so so so"))
    encoded_df = encode_documents(docs_df, vocabulary)
    assert_rows_equal(
        encoded_df.select("row", "ids", "n_tokens"), [("extra", ids, 3)] * 2
    )
    assert encode_documents(docs_df.limit(0), vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer_config(definition):
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "NFKC"}})
        )
