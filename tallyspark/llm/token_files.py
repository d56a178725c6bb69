"""Token-id files: a corpus encoded with a given tokenizer and range-coded.

Files hold documents in ascending id order: a magic number, the Zstandard-packed
table of document ids (and whether there is one) and lengths with its size, then the blocks of the range coder.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyspark.llm import range_coder
from tallyspark.llm.archive_files import read_file, write_file, written_files
from tallyspark.llm.tables import read_table

MAGIC = b"IDRC0003"
END_ID = 0
FILE_IDS = 1 << 23

#: Letters of the Latin script, which every version of Unicode counts as letters.
LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
LATIN_WORD = re.compile(f"[{LATIN}]+")
#: Characters that are cut into words at once.
CUT_CHARS = 1 << 22
#: New words after which those not met since the last such point are forgotten.
KNOWN_WORDS = 500_000

#: Kinds of characters. Tokenizers may differ on whether an unclear one is white space.
OTHER, LETTER, DIGIT, SIGN, APOSTROPHE, BLANK, SPACE, UNCLEAR = range(8)


def _kinds() -> np.ndarray:
    """The kind of every character, by code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    narrow = "".join(map(chr, range(0x3001)))  # all but OTHER lie below
    for kind, chars in ((UNCLEAR, r"\s\u180e"), (SPACE, r"\t\n\r"), (BLANK, " "), (LETTER, LATIN), (DIGIT, "0-9"),
                        (SIGN, r"!-/:-@\[-`{-~"), (APOSTROPHE, "'")):
        kinds[[match.start() for match in re.finditer(f"[{chars}]", narrow)]] = kind
    return kinds


def _cuts(by_kind: bool) -> np.ndarray:
    """Whether a token always starts at a character, by the kinds of the one before, itself and the one after.

    That holds for a blank between two words. ``by_kind`` adds what the usual byte-level pattern splits: runs of
    letters, digits and signs (an apostrophe may join letters), and white space, whose last character is apart.
    """
    before, here, after = np.indices((8, 8, 8))
    if not by_kind:
        return ((before < BLANK) & (here == BLANK) & (after < BLANK)).ravel()
    space = (here == BLANK) | (here == SPACE)
    run = (before >= LETTER) & (before <= SIGN) & (here >= LETTER) & (here <= APOSTROPHE) & (before != here)
    return (space & ((before < BLANK) | (after < BLANK)) | (before == SPACE) & (here < BLANK)
            | run & ~((before == SIGN) & (here == APOSTROPHE))).ravel()


KINDS = _kinds()


class _Spelling(dict):
    """How a byte-level tokenizer spells each character, for ``str.translate``."""

    def __missing__(self, char: int) -> str:
        self[char] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(char))[0][0]
        return self[char]


class _KnownWords(dict):
    """Token ids of words that begin with ``lead``, looked up once each.

    With ``direct``, runs of letters go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, direct: bool):
        self.tokenizer, self.merge, self.lead, self.direct = tokenizer, tokenizer.model.tokenize, lead, direct
        self.older: dict[str, bytes] = {}
        self.spelling = _Spelling()
        self.sign = lead.translate(self.spelling)

    def _encode(self, word: str) -> bytes:
        letters = word[len(self.lead):]
        if self.direct and LATIN_WORD.fullmatch(letters):
            spelled = letters if letters.isascii() else letters.translate(self.spelling)
            ids = [token.id for token in self.merge(self.sign + spelled)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        content = self[word] = self.older.pop(word, None) or self._encode(word)
        return content

    def age(self) -> None:
        """Forgets the words that were not met since the last call."""
        self.older = dict(self)
        self.clear()


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Texts are cut where a token always starts, so the ids of a text are those of
    its words in a row, and known words are looked up. Words that were not met for
    long are forgotten. Texts with a token that was added to the model are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        how = self.tokenizer.pre_tokenizer
        usual = (self.tokenizer.normalizer is None and isinstance(how, ByteLevel) and how.use_regex
                 and not how.add_prefix_space)
        self.cuts = _cuts(usual)
        self.opening = _KnownWords(self.tokenizer, "", usual)
        self.known = _KnownWords(self.tokenizer, " ", usual)

    def _cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of all texts, with a line feed after each text, and the places of those line feeds."""
        joined = "\n".join([*texts, ""])
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        kinds = KINDS.take(chars).astype(np.uint16)
        around = kinds << 3
        around[1:] += kinds[:-1] << 6
        around[:-1] += kinds[1:]
        starts = self.cuts.take(around)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts[0] = starts[ends] = starts[ends[:-1] + 1] = True
        at = np.flatnonzero(starts)
        content = joined.encode()
        offsets = np.append(at, len(chars))
        if len(content) > len(chars):
            wide = np.cumsum((chars > 0x7F).astype(np.int8) + (chars > 0x7FF) + (chars > 0xFFFF), dtype=np.int64)
            offsets[1:] += wide[offsets[1:] - 1]
        words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(content))
        return words.dictionary_encode(), np.searchsorted(at, ends)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        words, ends = self._cut(texts)
        known, opening = self.known, self.opening
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        contents = [(known if word[0] == " " else opening)[word] for word in distinct]
        places = np.cumsum([0, *map(len, contents), 0]) // 4
        which = words.indices.to_numpy().copy()
        which[ends] = len(contents)  # the line feeds between texts have no ids
        ids = pa.LargeListArray.from_arrays(places, np.frombuffer(b"".join(contents), "<u4")).take(pa.array(which))
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[ends])[:-1]

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        sizes = np.cumsum([len(text) for text in texts])
        for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // CUT_CHARS)) + 1):
            if len(self.known) + len(self.opening) > KNOWN_WORDS:
                self.known.age()
                self.opening.age()
            own = [texts[i] for i in some]
            whole = {i for i, text in enumerate(own) if any(token in text for token in self.added)}
            for i, ids in enumerate(self._encode(["" if i in whole else text for i, text in enumerate(own)])):
                yield (np.array(self.tokenizer.encode(own[i], add_special_tokens=False).ids, "<u4")
                       if i in whole else ids)


@cache
def worker_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its known words from task to task."""
    return WordEncoder(tokenizer_file)


def pack_file(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    table = np.array([[i or 0 for i in doc_ids], [i is not None for i in doc_ids],
                      [len(d) for d in documents]], "<i8").tobytes()
    packed = zstandard.compress(table)
    return b"".join((MAGIC, struct.pack("<Q", len(packed)), packed,
                     range_coder.encode(np.concatenate(documents))))


def unpack_file(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, end id included."""
    if content[:8] != MAGIC:
        raise ValueError("not a token-id file")
    size = struct.unpack_from("<Q", content, 8)[0]
    doc_ids, named, lengths = np.frombuffer(zstandard.decompress(content[16:16 + size]), "<i8").reshape(3, -1)
    blocks = range_coder.decode(content[16 + size:])
    ids = np.zeros(0, np.uint32)
    for doc_id, has_id, length in zip(doc_ids.tolist(), named.tolist(), lengths.tolist()):
        parts = [ids]
        have = len(ids)
        while have < length:
            parts.append(next(blocks))
            have += len(parts[-1])
        ids = np.concatenate(parts) if len(parts) > 1 else ids
        yield doc_id if has_id else None, ids[:length]
        ids = ids[length:]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text (null: empty), add ``end_id``, write ids by ascending document id.

    Returns the manifest: path, first_doc_id, n_docs, n_tokens and the file's
    place (task, number). Documents without an id come first. Repeated rows are
    written each; other columns are ignored.
    """
    def write(folder: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_file)
        doc_ids: list[int] = []
        documents: list[np.ndarray] = []
        waiting = number = 0

        def finish() -> pd.DataFrame:
            path = write_file(folder, ".ids", pack_file(doc_ids, documents))
            return pd.DataFrame({"path": [path], "first_doc_id": pd.array(doc_ids[:1], "Int64"), "number": [number],
                                 "n_docs": [len(doc_ids)], "n_tokens": [waiting]})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder(batch["text"].tolist())):
                doc_ids.append(int(doc_id) if doc_id else None)
                documents.append(np.append(ids, np.uint32(end_id)))
                waiting += len(ids) + 1
                if waiting >= FILE_IDS:
                    yield finish()
                    doc_ids, documents, waiting, number = [], [], 0, number + 1
        if doc_ids:
            yield finish()

    rows = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            # Ids travel as text, as a missing one would turn its batch's numbers into doubles.
            .withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    return written_files(rows, "token-files",
                         "path string, first_doc_id long, number int, n_docs long, n_tokens long", write)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start`` and its token ids' digest.

    ``start`` counts the ids of all documents before it. ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) include the end id.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                rows = []
                for doc_id, ids in unpack_file(read_file(path)):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                doc_ids, *rest = zip(*rows)
                yield pd.DataFrame(dict(zip(["doc_id", "start", "n_tokens", "ids_crc32"],
                                            [pd.array(doc_ids, "Int64"), *rest])))

    # One row per file. Documents with one id share a task, so (first_doc_id, number) orders the files.
    before = Window.orderBy("first_doc_id", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every row of ``documents`` as token ids and lists what the files hold."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file))
