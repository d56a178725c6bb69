"""Word hashes against Python's own words."""

from tallyspark.llm.shingles import PIECE_CHARS, WORDS, shingle_hashes, word_hashes


def test_equal_words_and_only_they_share_a_hash():
    # Made-up texts: words across piece ends, no words, other scripts, repeats.
    texts = ["", " .", "a", "a b a_1 é ß 東京 a", "x" * (PIECE_CHARS + 9) + " ab", " " * PIECE_CHARS + "b a",
             "y" * (3 * PIECE_CHARS) + ".z", "ab " * PIECE_CHARS]
    hash_of = {}
    for text in texts:
        words, hashes = WORDS.findall(text), word_hashes(text).tolist()
        assert len(words) == len(hashes)
        assert all(hash_of.setdefault(w, h) == h for w, h in zip(words, hashes))
    assert len(set(hash_of.values())) == len(hash_of)


def test_shingles_are_a_set_of_five_words():
    assert len(shingle_hashes("one two three four five six")) == 2
    assert len(shingle_hashes("One, two!")) == 1 and len(shingle_hashes("...")) == 0
    assert len(shingle_hashes("a b c d e " * 50)) == 5
    assert (shingle_hashes("a B c") == shingle_hashes("A b, C.")).all()
