"""Records without escapes are flattened by the standard parser, with the same leaves."""

from __future__ import annotations

import pytest

from eventloom.functions import records as R

PLAIN = ['{"a":{"b":1.50,"c":[{"d":null},"x é"]},"e":-0,"f":1E5,"g":[],"h":{},"i":[true,false]}', '7', '"s"', '[[1],{"":2}]',
         '{"a":{"b":1},"a_b":2}', '{"a_b":2,"a":{"b":1}}', ' { "a" : [ 1 , 2 ] } ']


@pytest.mark.parametrize("text", PLAIN)
def test_plain_records(text, monkeypatch):
    expected = R._scanned_leaves(text)
    monkeypatch.setattr(R, "_scanned_leaves", None)
    assert list(R.leaf_texts(text).items()) == list(expected.items())


@pytest.mark.parametrize("text", ['{"a":{"b":1},"a_b":2,"a":{"b":3}}', r'{"ab":"\/"}', "[" * 3000 + "1" + "]" * 3000])
def test_other_records(text):
    assert R.leaf_texts(text) == R._scanned_leaves(text)
