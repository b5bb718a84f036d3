import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plantdesk.llm.blocks import split_into_blocks, tokenize_words


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0é \t\n\x0b\x1f\u00a0", max_size=40), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    words = tokenize_words(pa.array(texts))
    assert words.per_text.tolist() == list(map(len, expected))
    expected_words = sum(expected, [])
    hashes = words.hashes.tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


def test_blocks_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * size for size in (0, 900, 50_000, 10, 10, 3000)])
    blocks = split_into_blocks(texts, 2000)
    assert (
        len(blocks) > 2
        and pa.concat_arrays([texts[block] for block in blocks]) == texts
    )
