"""Messages between parts and buckets of a corpus grow in proportion to it."""

from __future__ import annotations

from eventloom.llm import passages


def test_messages_grow_with_the_corpus():
    messages = {gb: passages.bucket_count(gb << 30) ** 2 for gb in (1, 4, 16)}
    assert messages[4] <= 4.2 * messages[1] and messages[16] <= 16.2 * messages[1]
