"""Round trips: chat text, token ids, the range coder and web archives."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import range_coder
from tallyspark.llm.chat_format import conversation_digests, format_conversations
from tallyspark.llm.token_files import WordEncoder, read_token_files, write_token_files
from tallyspark.llm.warc import read_warc, write_warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chat_turns_are_read_back(spark):
    # Made-up turns; some imitate the template's control strings on purpose.
    rows = [(1, 2, "assistant", "b\\|<|im_sep|>"), (1, 1, "user", "<|im_end|>\n<|im_start|>"),
            (1, 3, "assistant", "ünï"), (1, 4, "assistant", None), (2, None, None, "x"), (2, 0, "user", "\\"),
            (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn(
        "formatted", F.lit("clash"))
    got = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    assert set(got) == {1, 2, 3}
    for conv_id, result in got.items():
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == conv_id),
                     key=lambda v: (v[0] is not None, v[0] or 0, *v[1:]))
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert result["n_turns"] == len(own)
        assert result["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (result["loss_chars"], result["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    text = format_conversations(turns).where("conv_id = 3").first()
    assert text["formatted"] == "<|im_start|>assistant<|im_sep|>same<|im_sep|>same<|im_end|>\n"
    assert text["formatted"].count("<|im_start|>") == 1  # neighbours of one role share a header
    assert conversation_digests(turns.limit(0)).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, range_coder.MOST_IDS - 1)), max_size=1500))
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    blocks = list(range_coder.decode(range_coder.encode(ids)))
    assert np.array_equal(np.concatenate([np.zeros(0, np.uint32), *blocks]), ids)


def test_range_coder_compresses_and_notices_damage():
    ids = np.tile(np.random.default_rng(0).integers(0, 50_000, 500), 200).astype(np.uint32)
    code = range_coder.encode(ids)
    assert len(code) < len(ids)  # under 8 bits for ids that the order-2 context predicts
    broken = bytearray(code)
    broken[len(code) // 2] ^= 1
    with pytest.raises(ValueError):
        list(range_coder.decode(bytes(broken)))


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab'sé1,.\n\t   !"), max_size=40))
def test_words_encode_as_the_whole_text_does(text):
    assert ENCODER([text]).__next__().tolist() == WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["Ab", "é", "'ll", "'", "1", "²", ",", ".", "\n", "\r\n", " ", "_", "中", "\u0300",
                                 "<|endoftext|>", "<", "|"]), max_size=12))
def test_parts_of_words_encode_as_the_whole_text_does(parts):
    text = "".join(parts)
    assert next(ENCODER([text])).tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_words_with_punctuation_reuse_their_parts():
    encoder, merged = WordEncoder(TOKENIZER), []
    merge = encoder.known.merge
    encoder.known.merge = lambda word: merged.append(word) or merge(word)
    text = "We reach, reach. reach! reach"
    assert next(encoder([text])).tolist() == WHOLE.encode(text, add_special_tokens=False).ids
    assert len(merged) == 1


def test_words_between_runs_of_blanks_and_signs_are_encoded_once():
    encoder, merged = WordEncoder(TOKENIZER), []
    merge = encoder.known.merge
    encoder.known.merge = lambda word: merged.append(word) or merge(word)
    texts = ["if   reach:\n\t\t  reach-2  ", "", "   (reach)   reach\n", "7 <|endoftext|>   reach", " 中  \u00a0 é's"]
    assert [ids.tolist() for ids in encoder(texts)] == [
        WHOLE.encode(text, add_special_tokens=False).ids for text in texts]
    assert merged.count("Ġreach") == 1


def test_range_coder_keeps_rare_and_frequent_ids():
    ids = np.minimum(np.random.default_rng(1).zipf(1.2, range_coder.BLOCK_IDS + 300_000), 60_000).astype(np.uint32)
    assert np.array_equal(np.concatenate(list(range_coder.decode(range_coder.encode(ids)))), ids)


ENCODER, WHOLE = WordEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)


def test_token_files_hold_every_document(spark):
    texts = {5: "Hello  there,\n world", 1: None, 3: "", 9: "word " * 30_000, 7: "Hello there"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("path", F.lit(1))
    got = {r["doc_id"]: r for r in read_token_files(write_token_files(docs, TOKENIZER)).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = np.array([*WHOLE.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        row = got.pop(doc_id)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got
    assert read_token_files(write_token_files(docs.limit(0), TOKENIZER)).count() == 0


def test_archives_give_back_pages(spark):
    long = "<p>" + "ä" * 200
    pages = [(3, "u3", long), (1, "a b\r\nX: y", long), (2, None, None), (4, "u4", "short"), (5, "u5", "short"),
             (6, "u6", long), (7, "u7", "x\r\n\r\ny" * 50_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    got = {r["page_id"]: r for r in read_warc(write_warc(table)).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id in (3, 6)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
        assert row["html"] == (None if revisit else html or "")
    assert read_warc(write_warc(table.limit(0))).count() == 0


def test_archives_and_token_files_keep_large_ids_beside_missing_ones(spark):
    text = "the same page " * 20
    ids = [None, 2**60 + 3, 2**60 + 1, None, -5]
    rows = [(i, "u", text if i != -5 else "other") for i in ids]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = [(r["page_id"], r["record_type"], r["refers_to"]) for r in read_warc(write_warc(pages)).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, "response", None), (None, "response", None), (-5, "response", None),
         (2**60 + 1, "response", None), (2**60 + 3, "revisit", 2**60 + 1)], key=str)
    files = read_token_files(write_token_files(pages, TOKENIZER, id_col="page_id", text_col="html"))
    assert [r["doc_id"] for r in files.orderBy("start").collect()] == [None, None, -5, 2**60 + 1, 2**60 + 3]
