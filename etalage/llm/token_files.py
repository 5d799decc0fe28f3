"""Token ids in Parquet files, laid out for selective reads.

One row per document in doc_id order: its ids as a list column, its length, and
its place in the stream of all tokens. Ids are dictionary-encoded, falling back to
delta encoding where a dictionary grows too large. Row groups and pages are kept
small, and pages are indexed, so that a reader who wants some documents or only
the metadata columns skips the other pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

PARQUET_LAYOUT = {
    "parquet.writer.version": "v2",             # delta encoding where no dictionary fits
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),        # row groups
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
CACHED_WORDS = 1 << 19
TEXTS_AT_ONCE = 2000
WORDS_AT_ONCE = 512
_BORDER = "\x01"        # stands between words encoded together; words that hold it are encoded alone
# Patterns over UTF-8 bytes. Plain letters are a-z and ß to ÿ, which no normalization changes.
_PLAIN_LETTER = r"[a-z]|\xC3[\x9F-\xB6\xB8-\xBF]"
_MARK_AFTER_WORD = rf"([A-Z]|{_PLAIN_LETTER})([!-&(-/:-@\[-`{{-~])"     # any mark of ASCII but the apostrophe, which may belong to the word


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space and never join words across it.

    The library encodes each different word once; marks after a word count as a word of their own.
    Known words and their ids are two Arrow columns, so that texts are cut, looked up and put
    together without a Python object per word. Most of the library's time goes into starting on a
    text and into normalizing it, so new words are handed over many at a time, and words of plain
    small letters go straight to the model.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array([], pa.list_(pa.int32()))
        border = _ids(self.tokenizer, _BORDER)
        if len(border) != 1:
            raise ValueError("the tokenizer has no single id for the border between words")
        self._border = border[0]
        self._lowers = np.array_equal(_ids(self.tokenizer, "AZ Words IT'S"), _ids(self.tokenizer, "az words it's"))
        self._model = Tokenizer(self.tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        letters = " ".join(["words", *map(chr, [*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100)])])
        self._plain = np.array_equal(_ids(self.tokenizer, letters), _ids(self._model, letters))

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of plain small letters, and where each word ends in them."""
        ids = _ids(self._model, " ".join(words))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._encode_any(words)

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words, and where each word ends in them."""
        if any(_BORDER in w for w in words):
            each = [_ids(self.tokenizer, w) for w in words]
            return np.concatenate(each), np.cumsum([len(x) for x in each])
        ids = _ids(self.tokenizer, f" {_BORDER} ".join([*words, ""]))
        borders = np.flatnonzero(ids == self._border)
        return np.delete(ids, borders), borders - np.arange(len(borders))

    def _learn(self, words: pa.Array, plain: bool) -> None:
        encode, texts = self._encode_plain if plain else self._encode_any, [w.decode() for w in words.to_pylist()]
        ids, ends, n = [], [np.zeros(1, np.int64)], 0
        for i in range(0, len(texts), WORDS_AT_ONCE):
            some, their_ends = encode(texts[i:i + WORDS_AT_ONCE])
            ids.append(some)
            ends.append(their_ends + n)
            n += len(some)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(ids))])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of these different words stands among the known ones; new words are learned."""
        if len(self._words) > CACHED_WORDS:        # keep the newer half
            self._words, self._ids = (pa.concat_arrays([x[-CACHED_WORDS // 2:]]) for x in (self._words, self._ids))
        places = pc.fill_null(pc.index_in(words, value_set=self._words), -1).to_numpy().copy()
        simple = pc.match_substring_regex(words, f"^({_PLAIN_LETTER})+$").to_numpy(zero_copy_only=False) & self._plain
        for plain in (True, False):
            new = np.flatnonzero((places < 0) & (simple == plain))
            if len(new):
                places[new] = len(self._words) + np.arange(len(new))
                self._learn(words.take(pa.array(new)), plain)
        return places

    def encode_column(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of every text, each with end_id after them; null texts are empty."""
        texts = texts.take(pa.array(np.arange(len(texts))))     # a copy: Arrow's ascii_lower reads the cast of a slice wrongly
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self._lowers:
            texts = pc.ascii_lower(texts)      # A-Z only, which leaves fewer words to learn
        texts = pc.replace_substring_regex(texts.cast(pa.large_binary()), _MARK_AFTER_WORD, r"\1 \2")
        texts = pc.replace_substring(texts, "\n", " ")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        places = self._places(coded.dictionary)
        ids = self._ids.take(pa.array(places[coded.indices.to_numpy()]))
        ends = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        return pa.ListArray.from_arrays((ends + np.arange(len(ends))).astype(np.int32), np.insert(ids.values.to_numpy(), ends[1:], end_id))

    def encode(self, texts: Sequence[str], end_id: int) -> list[np.ndarray]:
        return [x.values.to_numpy() for x in self.encode_column(pa.array(texts, pa.large_string()), end_id)]


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every text and write the ids to a new folder, in ascending doc_id order over its files.

    tokenizer is the content of a tokenizer file, sent along with the tasks. Null
    texts are empty; each document ends with end_id. Documents of one doc_id are
    ordered by text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = _encoder(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(i, TEXTS_AT_ONCE)
                ids = encoder.encode_column(rows["text"], end_id)
                n = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(np.full(len(n), part, np.int32)), pa.array(before + np.cumsum(n) - n),
                                                  pa.array(n), ids], ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                before += int(n.sum())

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>")
     .write.options(**PARQUET_LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of a folder that write_tokens made.

    start counts the ids of all documents before. It needs the lengths only, one
    sum per file, so reading it for some documents leaves other ids unread. The
    sums, one row per file, are broadcast, so that the ids stay where they are read.
    """
    rows = spark.read.parquet(path)
    sums = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)     # one row per file
    offsets = sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"),
                                             "n_tokens", "ids")
