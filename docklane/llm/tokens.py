"""Tokenize whole texts and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from docklane.llm.corpus import text_or_empty

_REMEMBERED_WORDS = 1 << 20
_MAX_CACHED_WORD_LENGTH = 64
_PROBE_TEXT = " It's one,\tTWO!?  3.5\n\nÉté: - Straße... así; \r\n"

# UTF-8 encoded Latin-1 letters (still letters under any normalisation) and trailing punctuation.
_PLAIN_WORD = re.compile(
    rb"((?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++)([!-&(-/:;?]*)"
)

_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder(dict):
    """Encodes texts as 32-bit token ids, using a bounded per-word cache.

    A word tokenizer drops whitespace, folds case and splits letters from punctuation, so a word's
    ids do not depend on its context or case. Most words repeat, which makes them worth caching.
    If per-word encoding changes the ids of a probe text, each text is encoded whole instead.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {}
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            letters = filter(str.isalpha, map(chr, range(256)))
            self._spelling = {
                ord(c): pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters
            }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *map(str, added_tokens)]).encode()
        self.by_word = self._ids(probe) == b"".join(map(self._word_ids, probe.split()))

    def _ids(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _letter_ids(self, letters: str) -> bytes:
        """Encode lowercase letters, skipping the costly normalisation and pre-tokenization."""
        tokens = self._model.tokenize(letters.translate(self._spelling))
        return array("I", [token.id for token in tokens]).tobytes()

    def __missing__(self, word: bytes | str) -> bytes:
        if len(self) >= _REMEMBERED_WORDS:
            # Frequent words are cached early, so evict the newest entries.
            for _ in range(_REMEMBERED_WORDS // 8):
                self.popitem()
        ids = self._letter_ids(word) if isinstance(word, str) else self._ids(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _word_ids(self, word: bytes) -> bytes:
        if word.isalpha():
            return self[word.decode().lower()]
        match = _PLAIN_WORD.fullmatch(word)
        return self[match[1].decode().lower()] + self[match[2]] if match else self[word]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return the token ids of each text, packed as four bytes per id."""
        if not self.by_word:
            return list(map(self._ids, texts.cast(pa.binary()).to_pylist()))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._word_ids, distinct)), pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the ids into chunks of ``capacity``.

    A row's last chunk may be shorter. ``tokenizer_path`` points to a ``tokenizers`` file, which is
    broadcast to the executors. The result has ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (over the ids as little-endian 32-bit integers) and, if ``with_ids`` is set,
    ``ids``. A null or empty text yields only ``eos_id``. Every row is processed regardless of its
    id, so duplicate rows produce duplicate chunks.
    """
    schema = pa.schema(
        _PIECE_FIELDS | ({"ids": pa.list_(pa.int32())} if with_ids else {})
    )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    eos_bytes = array("I", [eos_id]).tobytes()

    def split_into_chunks(doc_id: int | None, encoded: bytes) -> Iterator[tuple]:
        ids = np.frombuffer(encoded + eos_bytes, np.int32)
        for index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, index, start, len(chunk), zlib.crc32(
                chunk.astype("<u4")
            ), chunk

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for batch in batches:
            rows = zip(
                batch["doc_id"].to_pylist(),
                broadcast.value["encoder"].encode(batch["text"]),
            )
            columns = list(
                zip(*(chunk for row in rows for chunk in split_into_chunks(*row)))
            )
            yield pa.record_batch(columns[: len(schema)], schema)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(schema))
