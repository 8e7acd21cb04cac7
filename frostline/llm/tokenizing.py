"""Encoding text with a subword vocabulary file inside Spark tasks.

The vocabularies used here drop white space and cut text into words before
they look for pieces, so a text's ids are the ids of its words in order. Each
distinct word is therefore encoded once and its ids are copied to every place
where it occurs, which costs far less than encoding running text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from frostline.llm.arrow_text import spread, split_words

CACHE_WORDS = 800_000
# Chunks whose words depend on more than letter, digit and symbol runs:
# control strings, apostrophe endings, combining marks, other white space.
_WHOLE = r"<\||'|\p{M}|\p{Z}|\x{130}|[\x1c-\x1f]|\x{85}"
_RUNS = r"(\p{L}+|\p{N}|[^\p{L}\p{N}]+)"
_encoders: dict[str, "WordEncoder"] = {}


def encoder(path: str) -> "WordEncoder":
    """The process-wide encoder of a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    """Encodes Arrow string arrays with a ``tokenizers`` file.

    Remembers the ids of up to ``CACHE_WORDS`` words between calls.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Pieces that close a word; they separate the words of a joined text.
        self.closes = np.zeros(self.size, dtype=bool)
        self.closes[[i for piece, i in vocab.items() if piece.endswith("</w>")]] = True
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, dtype=np.uint32) for c in coded]

    def _learn(self, words: list[str], joined: bool) -> None:
        """Encode new words, ``joined`` by blanks where each is one word."""
        lengths, ids = [], []
        for at in range(0, len(words), 500):
            group = words[at:at + 500]
            if joined:
                coded = self._ids([" ".join(group)])[0]
                ends = np.flatnonzero(self.closes[coded]) + 1
            if joined and len(ends) == len(group):
                lengths.append(np.diff(ends, prepend=0))
                ids.append(coded)
            else:
                each = self._ids(group)
                lengths.append(np.array([len(x) for x in each], dtype=np.int64))
                ids.extend(each)
        self.known.update(zip(words, range(len(self.lengths), len(self.lengths) + len(words))))
        self.lengths = np.concatenate([self.lengths, *lengths])
        self.ids = np.concatenate([self.ids, *ids])

    def _places(self, words: pa.Array, joined: bool) -> np.ndarray:
        """Position of every word in the remembered table, learning new ones."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        missing = [w for w in distinct if w not in self.known]
        if missing:
            self._learn(missing, joined)
        place = np.fromiter((self.known[w] for w in distinct), dtype=np.int64,
                            count=len(distinct))
        return place[coded.indices.to_numpy()] if len(distinct) else place

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of the texts in it.

        ``end_id`` is appended to every text. NULL texts count as empty.
        """
        if len(self.known) > CACHE_WORDS:
            self._reset()
        chunks, offsets = split_words(texts, lower=False)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary
        single = pc.utf8_is_alpha(distinct).to_numpy(zero_copy_only=False).copy()
        mixed = np.flatnonzero(~single)
        single[mixed] = pc.match_substring_regex(distinct.take(pa.array(mixed)),
                                                 _WHOLE).to_numpy(zero_copy_only=False)
        runs = pc.ascii_split_whitespace(pc.replace_substring_regex(
            pc.ascii_lower(distinct.filter(pa.array(~single))), _RUNS, r"\1 "))
        words, bounds = runs.flatten(), runs.offsets.to_numpy().astype(np.int64)
        filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
        alpha = np.ones(len(distinct), dtype=bool)
        alpha[mixed] = False
        whole = single & ~alpha
        parts = np.concatenate([self._places(distinct.filter(pa.array(whole)), False),
                                self._places(pc.ascii_lower(distinct.filter(pa.array(alpha))), True),
                                self._places(words.filter(pa.array(filled)), True)])
        n_whole, n_single = int(whole.sum()), int(single.sum())
        first = np.empty(len(distinct), dtype=np.int64)  # a chunk's words within parts
        count = np.ones(len(distinct), dtype=np.int64)
        first[whole], first[alpha] = np.arange(n_whole), np.arange(n_whole, n_single)
        first[~single], count[~single] = n_single + bounds[:-1], np.diff(bounds)

        # Ids of the distinct chunks, then of the running text.
        starts = np.cumsum(self.lengths) - self.lengths
        order = parts[spread(first, count)]
        table = self.ids[spread(starts[order], self.lengths[order])]
        ends = np.concatenate([[0], np.cumsum(self.lengths[order])])
        chunk_ends = ends[np.concatenate([[0], np.cumsum(count)])]
        at = coded.indices.to_numpy()
        lengths = np.diff(chunk_ends)[at]
        flat = table[spread(chunk_ends[:-1][at], lengths)]
        text_ends = np.concatenate([[0], np.cumsum(lengths)])[offsets].astype(np.int64)
        if end_id is None:
            return flat, text_ends
        return (np.insert(flat, text_ends[1:], np.uint32(end_id)),
                text_ends + np.arange(len(text_ends)))
