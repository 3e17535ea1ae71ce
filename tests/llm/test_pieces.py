"""Long texts without a space get the same pieces as short ones."""

import os
import re

import pytest

from outreach_engine.llm.pieces import BYTE_SCORE, SPACE, PieceVocabulary
from outreach_engine.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.path.dirname(tokenizer_file()), "piece_bpe_32k.model"), "rb") as f:
        return PieceVocabulary(f.read())


@pytest.mark.parametrize("part", [None, "東京都に住む人々の生活", "été𝔘\x00ß"])
def test_pieces_cross_every_slice(vocabulary, part):
    # Pieces of 11 characters do not end at round thousands.
    part = part or next(p for p in vocabulary.pieces if p.isalpha() and len(p) == 11)
    text = (part * 1_000)[:4_500]
    want = vocabulary.best_pieces([SPACE + text])[0]
    assert vocabulary.encode([text])[0].tolist() == want
    for step in (1, 7, 1_000):
        assert vocabulary.best_pieces_of_long(SPACE + text, step) == want


def test_no_other_pieces_score_higher(vocabulary):
    """Totals equal those of a plain search through all ways to cut each word."""
    scores = {vocabulary.pieces[i]: score for _, ids, all_scores in vocabulary.by_length.values()
              for i, score in zip(ids.tolist(), all_scores.tolist(), strict=True)}

    def best(word):
        totals = [0.0]
        for end in range(1, len(word) + 1):
            spelt = totals[-1] + BYTE_SCORE * len(word[end - 1].encode())
            totals.append(max([spelt, *(totals[a] + scores[word[a:end]] for a in range(end) if word[a:end] in scores)]))
        return totals[-1]

    text = "The  unbelievable newspaperwoman's   été, 漢字 and 𝔘nicode\nwere\x00 thirteen-and-a-half __init__  "
    ids = vocabulary.encode([text])[0]
    assert vocabulary.decode(ids) == text
    total = sum(scores.get(vocabulary.pieces[i], BYTE_SCORE) for i in ids.tolist())
    assert total == pytest.approx(sum(map(best, re.findall("▁+[^▁]*", SPACE + text.replace(" ", SPACE)))))
