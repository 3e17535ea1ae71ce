"""Encoding word by word gives the ids of encoding the whole text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outreach_engine.llm.tokens import WordEncoder, tokenizer_file

with open(tokenizer_file(), encoding="utf-8") as f:
    SETUP = f.read()
WHOLE = Tokenizer.from_str(SETUP)
WORDS = WordEncoder(SETUP, max_words=300, block_bytes=200)
PARTS = st.sampled_from([" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "　", "a", "the", "It's", "'s", "42", ".", "...", "é", "漢", "𝔘",
                         "<|endoftext|>", "word", "\x00"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=40).map("".join) | st.text(max_size=60), max_size=5))
def test_same_ids_as_the_whole_text(texts):
    got = [list(map(int, ids)) for ids in WORDS.encode(pa.array(texts, pa.string()))]
    assert got == [WHOLE.encode(t, add_special_tokens=False).ids for t in texts]
