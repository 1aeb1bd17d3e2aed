"""Word by word encoding against encoding whole texts."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from talentlake.llm import tokens


def test_words_give_the_ids_of_whole_texts_also_when_known_words_are_dropped(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 5)
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    by_word, whole = tokens.word_encoder.__wrapped__(tokenizer), tokens.text_encoder(tokenizer)
    # Made-up texts with marks, digits, capitals and letters beyond ASCII.
    for texts in (["The cat, the CAT. The", None, "", " \t\n"], [], ["cat. cat., a.b, 3.5 x-Y .", "ÉCOLE École İx ΣΑΣ ſ K 漢字。 🙂 ok"],
                  ["the cat", "Cat THE wherever, whoever. " * 50, "."]):
        ids, sizes = by_word(pa.array(texts, pa.string()))
        want, counts = whole(pa.array(texts, pa.string()))
        assert np.array_equal(ids, want) and np.array_equal(sizes, counts)
