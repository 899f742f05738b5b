"""Tests comparing the failure-link automaton with quadratic greedy tokenization."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import queries
from staylens.llm.token_counts import LongestMatchAutomaton, count_tokens
from staylens.llm.vocabularies import read_pieces, get_tokenizer_path
from tests.llm.corpus import make_documents_df, with_clashing_columns

SUBWORD_SETS = st.sets(st.text("abc", min_size=1, max_size=5), max_size=14)


def count_tokens_greedy(
    word: str, initial_tokens: set[str], continuation_tokens: set[str]
) -> int | None:
    count = 0
    while word:
        vocabulary = continuation_tokens if count else initial_tokens
        length = next(
            (n for n in range(len(word), 0, -1) if word[:n] in vocabulary), None
        )
        if length is None:
            return None
        word, count = word[length:], count + 1
    return count


@settings(max_examples=400, deadline=None)
@given(SUBWORD_SETS, SUBWORD_SETS, st.lists(st.text("abc", max_size=12), max_size=20))
def test_counts_match_greedy_tokenization(initial_tokens, continuation_tokens, words):
    automaton = LongestMatchAutomaton(initial_tokens, continuation_tokens)
    for word in words:
        assert automaton.count(word) == count_tokens_greedy(
            word, initial_tokens, continuation_tokens
        )


def test_handles_edge_case_rows(spark):
    automaton = LongestMatchAutomaton.from_word_pieces(
        "a abcdx ##b ##c ##cdy ##dz ,".split()
    )
    records = [
        (1, "abcdz,a"),
        (1, "abcdz,a"),
        (2, None),
        (3, " \n"),
        (None, "abcd 日本!"),
    ]
    df = with_clashing_columns(
        make_documents_df(spark, [*records, (4, "a" + "b" * 200_000)]), "n_tokens"
    )
    assert [tuple(row) for row in count_tokens(df, automaton).collect()] == [
        (1, 3, 6, 0),
        (1, 3, 6, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (None, 3, 3, 3),
        (4, 1, 200_001, 0),
    ]
    assert count_tokens(df.limit(0), automaton).collect() == []


def test_numbers_are_tokenized_per_digit():
    automaton = LongestMatchAutomaton.from_sentencepiece(
        get_tokenizer_path(queries.PIECES_FILE)
    )
    assert automaton.count("2024") == 4


def test_query_matches_greedy_tokenization(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    pieces = read_pieces(get_tokenizer_path(queries.PIECES_FILE))
    vocabulary = {
        piece.spelling.decode() for piece in pieces if not piece.is_fallback_byte
    }
    initial_tokens = {piece[1:] for piece in vocabulary if piece.startswith(" ")}
    initial_tokens |= {piece for piece in vocabulary if len(piece) == 1}
    actual = dict(
        queries.word_piece_counts(spark, data_dir)["doc_id", "n_tokens"].collect()
    )
    rows = queries.read_table(spark, data_dir, "documents").collect()
    assert len(actual) == len(rows)
    for row in rows:
        words = re.findall(r"[^\W_]+|\S", row.text)
        assert actual[row.doc_id] == sum(
            count_tokens_greedy(w, initial_tokens, vocabulary) or 1 for w in words
        )
