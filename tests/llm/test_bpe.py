"""Test BPE encoding and decoding against the Tokenizers library, and the transducer for correctness and minimality."""

import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.bpe import Codec
from halfstar.llm.bpe_rules import BpeRules
from halfstar.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from halfstar.llm.transducer import Transducer, compile_transducer
from halfstar.llm.vocabularies import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    has_own_columns,
    table,
    words_of,
)

# Synthetic adversarial inputs: contractions, special tokens, combining marks, unusual casing and very long words.
TOKENIZER_EDGE_CASES = [
    "It's they'RE ''s !'d 'llama rock'n'roll 1984 3.14 ½ ²x a×b÷c",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| >",
    "é ́e Å Å İstanbul ΟΔΟΣ ẞß ǅ µÿ 각",
    "".join(random.Random(1).choices("aeinrst", k=3000)) + "!" * 999,
    " ".join("ab" * n for n in range(20, 30)),
    "".join(map(chr, range(1, 0x500))),
]
ROWS = [*enumerate(TOKENIZER_EDGE_CASES), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(WORD_VOCABULARY)


@pytest.fixture(scope="module")
def rules(vocabulary):
    return BpeRules.parse(vocabulary.content)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_buffer(vocabulary.content)


def build_transducer(content, directory):
    (directory / "lexicon").write_bytes(content)
    return Transducer(str(directory / "lexicon"))


@pytest.mark.parametrize(
    ("fitted", "max_words"),
    [(ROWS, 10**6), (ROWS, 300), ([], 300)],
    ids=["all", "some", "none"],
)
def test_token_ids_are_independent_of_lexicon(
    spark, vocabulary, library, fitted, max_words
):
    codec = Codec.fit(table(spark, fitted), vocabulary, max_words)
    actual = codec.encode(
        table(spark, ROWS).selectExpr("*", "0 AS ids"), decoded=True
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(ROWS) and all(
        map(has_own_columns, actual)
    )
    for row in actual:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    assert codec.encode(table(spark, [])).isEmpty()


def test_lexicon_stores_most_frequent_words_and_is_used_for_encoding(
    spark, vocabulary, tmp_path
):
    docs = table(spark, [(1, "Apple apple, apple pear pear plum")])
    Codec.fit(docs, vocabulary, max_words=2).save(spark, str(tmp_path / "saved"))
    is_known, _ = Transducer(str(tmp_path / "saved")).look_up(
        pa.array([b"apple", b"pear", b"plum", b","])
    )
    assert is_known.tolist() == [True, True, False, False]

    (tmp_path / "forged").write_bytes(compile_transducer({b"apple": [1, 2]}))
    assert Codec.load(spark, str(tmp_path / "forged"), vocabulary).encode(
        docs
    ).first().ids[:4] == [1, 2, 1, 2]


def test_decode_restores_normalised_words(spark, vocabulary, library):
    codec = Codec.fit(table(spark, []), vocabulary)
    ids = library.encode(
        "Crème  BRÛLÉE,\n漢字🙂<|endoftext|>ok", add_special_tokens=False
    ).ids
    encoded_df = table(
        spark,
        [(1, [None, -1, *ids, 10**6]), (2, None), (3, [])],
        "doc_id long, ids array<int>",
    )
    for readable, text in [
        (True, "crème brûlée , 漢字 🙂 <|endoftext|> ok"),
        (False, library.decode(ids, False)),
    ]:
        assert to_multiset(
            codec.decode(encoded_df, readable), "doc_id", "decoded"
        ) == to_multiset([(1, text), (2, ""), (3, "")])


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.text(
        st.one_of(st.sampled_from("aeilnrst' 1.É"), st.characters(codec="utf-8")),
        max_size=70,
    )
)
def test_pretokenization_and_merges_match_tokenizers_library(rules, library, text):
    words = rules.words_of(pa.array(words_of(text), pa.string())).flatten()
    assert (
        rules.merge(words).flatten().to_pylist()
        == library.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, max_examples=100, database=None)
@given(
    st.dictionaries(
        st.text("ab", max_size=5).map(str.encode),
        st.lists(st.integers(0, 1), max_size=3),
        max_size=20,
    )
)
def test_transducer_is_exact_and_minimal(tmp_path_factory, lexicon):
    transducer = build_transducer(
        compile_transducer(lexicon), tmp_path_factory.mktemp("lexicon")
    )
    prefixes = sorted(
        {word[:length] for word in lexicon for length in range(len(word) + 1)}
    )
    query_words = [*prefixes, *(prefix + b"a" for prefix in prefixes), b"c"]
    is_known, ids = transducer.look_up(pa.array(query_words))
    assert is_known.tolist() == [word in lexicon for word in query_words]
    assert ids.to_pylist() == [lexicon[word] for word in query_words if word in lexicon]

    state_signatures = set()
    for prefix in prefixes:
        outputs_by_suffix = {
            word[len(prefix) :]: tuple(output)
            for word, output in lexicon.items()
            if word.startswith(prefix)
        }
        common_prefix_length = len(commonprefix(list(outputs_by_suffix.values())))
        state_signatures.add(
            frozenset(
                (suffix, output[common_prefix_length:])
                for suffix, output in outputs_by_suffix.items()
            )
        )
    assert transducer.n_states == len(state_signatures) + 1


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError):
        BpeRules.parse(Vocabulary.from_file(BYTE_VOCABULARY).content)
