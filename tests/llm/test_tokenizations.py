"""SentencePiece encoding against the library, and token alignment against a comparison of all tokens."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from weft.llm import pieces, token_alignment
from weft.llm.tokens import read_ranks

PARTS = ["the", "The", " ", "  ", "\n", " \n", "a", "é", "①", "　", "ﬁ", "\0", "don't", "<s>", "<|endoftext|>", "123", "!!", "...", "👍🏽", "\x1c", "\x85", " word", "hello", "ｶﾞ", " ̈"]


def odd_texts(rng, count, size, marks=0.1):
    """Texts of words, symbols and white space; some hold the character that stands for a space."""
    return ["".join(rng.choice(PARTS + ["▁"] * (rng.random() < marks)) for _ in range(rng.randrange(size))) for _ in range(count)]


@pytest.fixture()
def small_parts(monkeypatch):
    """Long texts are handled in parts; these tests cut short ones."""
    monkeypatch.setattr(pieces, "PART", 30)
    monkeypatch.setattr(pieces, "DECODED", 7)
    monkeypatch.setattr(token_alignment, "AT_ONCE", 25)


def test_pieces_equal_the_library_and_tile_the_text(small_parts):
    encoder = pieces.Encoder(pieces.read_model())
    for text in odd_texts(random.Random(1), 3_000, 60):
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == encoder.library.encode(text)
        assert encoder.decode(ids) == encoder.library.decode(ids.tolist())
        assert starts[1:].tolist() == ends[:-1].tolist()
        assert not len(ids) or (starts[0], ends[-1]) == (0, len(text.encode()))


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("flag", [False, True])
def test_character_maps_equal_the_library(rule, flag):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=flag, remove_extra_whitespaces=flag, escape_whitespaces=flag)
    own = pieces.Normaliser(library.serialized_model_proto())
    for text in odd_texts(random.Random(2), 1_000, 12):
        found = own(text)
        assert found.text == library.normalize(text)
        data = text.encode()
        for character, starts in (("1", found.starts), ("f", found.starts)):
            place = found.text.find(character)
            if place >= 0:
                at = len(found.text[:place].encode())
                assert data[starts[at] : found.ends[at]].decode() in {"1": "1①123", "f": "fﬁ"}[character]


def aligned(text, both, first):
    """Tokens of both sides, links and groups by comparing all tokens with all others."""
    nothing = [], [], [], ""
    if not text:
        return nothing
    sides, written = [], (" " + text).encode()
    for ids, table in ((first.encode(" " + text, add_special_tokens=False).ids, both.bytes_a), (both.second.encode(text), both.bytes_b)):
        if b"".join(table[k] for k in ids) != written:
            return nothing
        ends = np.cumsum([len(table[k]) for k in ids]).tolist()
        sides.append([(end - len(table[k]), end, k) for k, end in zip(ids, ends)])
    a, b = sides
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    groups, start = [], 0
    for end in sorted({x[1] for x in a} & {y[1] for y in b}):
        groups.append("|".join(",".join(str(x[2]) for x in side if start <= x[0] < end) for side in sides))
        start = end
    return a, b, links, ";".join(groups)


def test_repeated_words_do_not_make_a_chunk_larger():
    both = token_alignment.tokenizers(read_ranks(), pieces.read_model())
    once, often = (token_alignment._chunk(["one two" + " one two" * times, None, "three"], both) for times in (0, 500))
    assert [len(once[k]) for k in ("places", "times")] == [len(often[k]) for k in ("places", "times")]
    assert once["n_pairs"].tolist() == often["n_pairs"].tolist() and once["n_pairs"][1] == 0
    assert (often["totals"][0] == 501 * once["totals"][0]).all()
