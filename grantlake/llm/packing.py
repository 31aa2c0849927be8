"""Pack tokenised documents into sequences by powers of two.

A document of n tokens is cut into pieces of ``max_length`` and then of the
powers of two in the binary form of the rest. Each piece is a sequence of its
own: no sequence crosses documents and none needs padding. Batches are drawn
from the sequences of one length, so ``length`` is the bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from grantlake.llm.words import coded_words, slices

_CACHED_BYTES = 60_000_000  # of learnt words in a Python worker, about
_WORD_BYTES = 200  # that one learnt word takes besides its letters
_JOINED_WORDS = 200
# Texts whose words only the tokenizer may change: combining marks, a capital that gains one, special tokens.
_DELICATE = r"\pM|\x{130}|<\|"
# Punctuation at the end of a word. In other scripts a letter may decompose and join it.
_ENDING = r"([\p{Latin}\pN])([[:punct:]]+)(\s|$)"


class WordTokenizer:
    """Token ids of texts, for lower-case vocabularies whose tokens mark the ends of words.

    Tokens of such a vocabulary never span white space, and a run of letters is
    one word, as is a run of punctuation. So each distinct word goes through the
    tokenizer once while it is remembered, whatever its capitals and the
    punctuation after it.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}
        self._held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(x.ids, "<u4").tobytes() for x in found]

    def _learn_letters(self, words: list[str]) -> None:
        """Remember words made of lower-case letters, many in one call."""
        joined = [" ".join(words[i : i + _JOINED_WORDS]) for i in range(0, len(words), _JOINED_WORDS)]
        ids = np.frombuffer(b"".join(self._encode(joined)), "<u4")
        data, at = ids.tobytes(), 0
        for word, end in zip(words, (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist(), strict=True):
            self._known[word] = data[at:end]
            at = end

    def _learn(self, words: set[str]) -> None:
        letters = {x for x in words if x.isalpha() and (x.isascii() or is_normalized("NFC", x) and x.lower().isalpha())}
        others = list(words - letters)
        self._known.update(zip(others, self._encode(others)))
        self._learn_letters(list(letters))
        self._held += sum(map(len, words)) + _WORD_BYTES * len(words)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        distinct, codes, texts_at = coded_words(_simplified(texts))
        if self._held > _CACHED_BYTES:
            self._known, self._held = {}, 0
        self._learn(set(distinct).difference(self._known))
        pieces = [self._known[word] for word in distinct]
        ids, lengths = np.frombuffer(b"".join(pieces), "<u4"), np.array([len(x) // 4 for x in pieces], np.int64)
        starts, counts = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        data = ids[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], counts)].tobytes()
        bounds = (4 * ends[texts_at]).tolist()
        return [data[i:j] for i, j in zip(bounds, bounds[1:])]


def _simplified(texts: pa.Array) -> pa.Array:
    """Texts of the same tokens but fewer distinct words: lower case, punctuation apart."""
    marked = pc.match_substring_regex(texts, r"\pM")
    composed = pa.array([normalize("NFC", x) for x in texts.filter(marked).to_pylist()], texts.type)
    composed = pc.replace_with_mask(texts, marked, composed)
    plain = pc.replace_substring_regex(pc.utf8_lower(composed), _ENDING, r"\1 \2 \3")
    return pc.if_else(pc.match_substring_regex(composed, _DELICATE), texts, plain)


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps the words it has learnt for later tasks."""
    return WordTokenizer(definition)


def piece_lengths(tokens: int, max_length: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then falling powers of two."""
    whole, rest = divmod(tokens, max_length)
    return [max_length] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_definition: str, max_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``), one row each.

    ``tokenizer_definition`` is the JSON text of a tokenizer that
    :class:`WordTokenizer` can use; ``max_length`` is a power of two. ``end_id`` follows each
    document, so an empty or null text has one token. Returns ``doc_id``,
    ``start`` (the document's tokens before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the sequence). Repeated rows are packed each on their
    own; ``row_id`` tells their pieces apart. Other columns are ignored.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, row_id long"
    end = np.asarray([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = worker_tokenizer(tokenizer_definition)
        for batch in (x.slice(i, j - i) for x in batches for i, j in slices(x["text"])):
            rows = []
            for doc_id, row_id, ids in zip(batch["doc_id"].to_pylist(), batch["row_id"].to_pylist(), tokenizer.encode(batch["text"])):
                ids += end
                tokens, start = len(ids) // 4, 0
                for length in piece_lengths(tokens, max_length):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens, row_id))
                    start += length
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["doc_id", "start", "length", "ids", "doc_tokens", "row_id"])

    pieces = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                         F.monotonically_increasing_id().alias("row_id")).mapInArrow(pack, schema)
    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"), "row_id")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """JSON text of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with ``ids_crc32`` in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "row_id")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``folder``, packed into sequences of at most 2048 tokens; ids as checksums."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return with_checksums(pack_documents(docs, tokenizer_file("word_bpe_49k.json")))
