"""Token ids of whole texts, from a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a task remembers at most; it then starts afresh.
MAX_KNOWN_WORDS = 500_000
#: Letters and marks by themselves that it remembers besides.
MAX_KNOWN_PIECES = 50_000
#: Text that is encoded at once, in bytes; a longer text is encoded by itself.
CHUNK_BYTES = 2_000_000
#: A word of Latin-1 letters that may end in ASCII marks. Apostrophes can join letters, and < can begin an added token.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")
#: The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, which travels to the executors; ``path`` defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def text_chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


class Encoder:
    """Encodes texts without special tokens; a null text has no ids.

    With a tokenizer that drops white space, a text's ids are those of its words in a row. Texts repeat
    words far more than they bring new ones, so each distinct word is encoded once, in its own spelling:
    capitals matter in added tokens and before combining marks. Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("Some words, in\na  Text.\n") == [i for w in ("Some", "words,", "in", "a", "Text.") for i in ids(w)]
        self._forget()
        self.plain_words = self.by_word and all(_packed(ids(w)) == self._plain_ids(w) for w in ("some", "Unencumbered,", "ZQXJ", "Éàöüñß!)", "a&&&"))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and the last one's end."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return _joined([_packed(e.ids) for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)])
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = pc.list_flatten(words).dictionary_encode()
        code = self._codes(coded.dictionary)[coded.indices.to_numpy()]
        first, length = self.bounds[code], self.bounds[code + 1] - self.bounds[code]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(first - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]

    def _forget(self) -> None:
        self.known, self.ids, self.bounds = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.pieces: dict[str, bytes] = {}

    def _codes(self, words: pa.Array) -> np.ndarray:
        """Each distinct word's place among the known ones; new words are encoded and added."""
        at = pc.index_in(words, self.known)
        new = words.filter(pc.is_null(at))
        ids, bounds = _joined(self._word_ids(new.to_pylist()))
        code = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        code[code < 0] = np.arange(len(new)) + len(self.known)
        self.bounds = np.concatenate([self.bounds, bounds[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self.known = pa.concat_arrays([self.known, new])
        return code

    def _word_ids(self, words: list[str]) -> list[bytes]:
        out = [self._plain_ids(w) if self.plain_words else None for w in words]
        rest = [w for w, ids in zip(words, out) if ids is None]
        encoded = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [_packed(next(encoded).ids) if ids is None else ids for ids in out]

    def _plain_ids(self, word: str) -> bytes | None:
        """The ids of a plain word, whose letters and marks the model sees one after the other; None for any other word."""
        plain = PLAIN_WORD.fullmatch(word)
        return self._model_ids(plain[1].lower()) + self._model_ids(plain[2]) if plain else None

    def _model_ids(self, piece: str) -> bytes:
        """The ids of letters or marks that the tokenizer neither changes nor splits before its model sees them."""
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > MAX_KNOWN_PIECES:
                self.pieces.clear()
            text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARS)
            ids = self.pieces[piece] = _packed(t.id for t in self.tokenizer.model.tokenize(text))
        return ids


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as bytes, four each: millions of small lists would keep the garbage collector busy."""
    return array("i", ids).tobytes()


def _joined(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and where each item's ids begin and the last one's end."""
    ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
    return np.frombuffer(b"".join(ids), np.int32), np.concatenate([[0], ends]).astype(np.int64)
