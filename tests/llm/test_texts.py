import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemill.llm.texts import (
    WORD_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    TokenisedTexts,
    iter_batch_slices,
)

TEXTS = st.lists(
    st.none() | st.text("abAZé😀É09_,. \t\n\x00\x1c\xa0", max_size=40),
    min_size=1,
    max_size=6,
)


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS, st.sampled_from([WORD_TOKEN_PATTERN, WHITESPACE_TOKEN_PATTERN]))
def test_tokens_match_reference_regex(texts, pattern):
    tokens = TokenisedTexts.split(
        pa.array(["skipped", *texts], pa.string())[1:], pattern
    )
    matches = [
        (i, match)
        for i, text in enumerate(texts)
        for match in re.finditer(pattern, ascii_lower(text))
    ]
    expected = [match[0] for _, match in matches]
    assert [token.decode() for token in tokens.encoded().to_pylist()] == expected
    assert tokens.owners().tolist() == [i for i, _ in matches]
    indices = np.arange(len(expected))
    assert list(zip(*tokens.character_spans(indices, indices), strict=True)) == [
        match.span() for _, match in matches
    ]
    assert (
        len({*zip(expected, tokens.hashes(), strict=True)})
        == len({*expected})
        == len({*tokens.hashes()})
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def test_batch_slices_respect_limits_without_splitting_texts():
    texts = pa.array(["aaa", None, "bb", "c" * 50, "", "d", "e", "f"])
    assert list(iter_batch_slices(texts, max_bytes=5, max_rows=3)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
        slice(7, 8),
    ]
