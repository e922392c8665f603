"""Words are merged once, whatever stands around them."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from eventloom.llm.bpe import Codec
from eventloom.llm.queries import WORD_TOKENIZER


def test_a_word_is_merged_once(monkeypatch):
    own = Codec(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    merged, merge = [], own.merge
    monkeypatch.setattr(own, "merge", lambda words: merged.extend(words) or merge(words))
    plain, marked = own.encode(["harbour", "harbour, (harbour)"])
    assert merged.count("harbour") == 1
    assert bytes(plain) in bytes(marked)


def test_new_words_of_all_texts_are_merged_together(monkeypatch):
    """Made-up words, short and very long ones, are merged by one call and as the library does."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    own, library, rng = Codec(path), Tokenizer.from_file(path), random.Random(3)
    calls, merge = [], own.merge
    monkeypatch.setattr(own, "merge", lambda words: calls.append(len(words)) or merge(words))
    texts = ["".join(rng.choices("aaabelnst", k=size)) for size in [*range(1, 60), 199, 200, 201, 2000]]
    assert [x.tolist() for x in own.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert calls == [len(set(texts))]
