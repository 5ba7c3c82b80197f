"""Token ids of whole texts from those of their chunks, each distinct chunk encoded once.

The supported tokenizers never join a space to the character before it.  A text can therefore be
cut before any single space that follows a visible character; the tokens of the chunks, one after
the other, are those of the whole text.  Natural text repeats most of its chunks, so each Python
worker remembers the ones it has met.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np

from starsales.llm.text_arrays import Spans, Texts, ranges, rows_at, span_hashes

#: Distinct chunks that a worker remembers before it drops those met once; this bounds its memory
#: and has no part in the result.
REMEMBERED_CHUNKS = 1_000_000
#: How byte-level vocabularies stored as rank files split a text before merging bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
#: Characters beyond which a chunk goes to the slower library, which takes white space of any length.
LONG_CHUNK = 100_000

#: The token ids of some strings, one string after the other, and the number for each.
Encoded = tuple[np.ndarray, np.ndarray]


def chunks_of(texts: Texts) -> Spans:
    """Cut every text before each single space between a visible character and another one.

    The character before the space must be ASCII or a two-byte letter: some longer characters are
    white space themselves, and there the text stays whole.
    """
    data, starts = texts
    filled = starts[:-1][starts[:-1] < starts[1:]]
    if len(data) < 3:
        return Spans(filled, starts[1:][starts[:-1] < starts[1:]], rows_at(texts, filled))
    ascii_before = (data > 0x20) & (data < 0x7F)
    letter_before = np.zeros(len(data), bool)
    letter_before[1:] = (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & (ascii_before | letter_before)[:-2] & (data[2:] > 0x20)
    cut[starts[1:-1][starts[1:-1] < len(data)]] = False
    last = starts[1:][starts[1:] > 0] - 1
    cut[last] = False
    cut[filled] = True
    first = np.flatnonzero(cut)
    return Spans(first, np.append(first[1:], len(data)), rows_at(texts, first))


class ChunkEncoder:
    """Encodes texts through ``encode``: a list of strings to all their token ids and the number for each.

    ``adds_space`` says that the tokenizer puts a space before every text itself, so that a chunk
    within a text goes to it without its own.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded], adds_space: bool):
        self.encode, self.adds_space = encode, adds_space
        self.forget()

    def forget(self) -> None:
        self._keep(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64),
                   np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def _keep(self, uses, keys, first, lengths, ids) -> None:
        self.uses, self.keys, self.first, self.lengths, self.ids = uses, keys, first, lengths, ids

    def _make_room(self, coming: int) -> None:
        """Drop what was met in one batch only; if that isn't enough, drop all."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) + coming > REMEMBERED_CHUNKS // 2:
            self.forget()
            return
        lengths = self.lengths[kept]
        self._keep(np.ones(len(kept), np.int64), self.keys[kept], np.cumsum(lengths) - lengths,
                   lengths, self.ids[ranges(self.first[kept], lengths)])

    def _learn(self, data: np.ndarray, keys: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
        ids, lengths = self.encode([data[a:b].tobytes().decode("utf-8")
                                    for a, b in zip(first.tolist(), end.tolist())])
        keys = np.append(self.keys, keys)
        order = np.argsort(keys, kind="stable")
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.first = np.append(self.first, begins)[order]
        self.lengths = np.append(self.lengths, lengths)[order]
        self.uses = np.append(self.uses, np.zeros(len(lengths), np.int64))[order]
        self.keys, self.ids = keys[order], np.append(self.ids, ids)

    def _entries(self, texts: Texts) -> tuple[Spans, np.ndarray]:
        """The chunks of the texts and the remembered entry of each."""
        chunks = chunks_of(texts)
        inner = self.adds_space & ~np.isin(chunks.first, texts.starts[:-1], assume_unique=False)
        first = chunks.first + inner
        keys, at, inverse = np.unique(span_hashes(texts.data, first, chunks.end),
                                      return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED_CHUNKS:
            self._make_room(len(keys))
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(texts.data, keys[new], first[at[new]], chunks.end[at[new]])
        entries = np.searchsorted(self.keys, keys)
        self.uses[entries] += 1
        return chunks, entries[inverse]

    def counts(self, texts: Texts) -> np.ndarray:
        """The number of tokens of each text."""
        chunks, entry = self._entries(texts)
        return np.bincount(chunks.row, self.lengths[entry], len(texts.starts) - 1).astype(np.int64)

    def tokens(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after the other, and the number for each text."""
        chunks, entry = self._entries(texts)
        lengths = self.lengths[entry]
        return (self.ids[ranges(self.first[entry], lengths)],
                np.bincount(chunks.row, lengths, len(texts.starts) - 1).astype(np.int64))


def _joined(found: Sequence[Sequence[int]]) -> Encoded:
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths


def _sentence_pieces(path: str) -> ChunkEncoder:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return ChunkEncoder(lambda texts: _joined(model.encode(texts, num_threads=1)), adds_space=True)


@cache
def _json_model(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _byte_ranks(path: str) -> ChunkEncoder:
    """A byte-level vocabulary stored as lines of a token in base64 and its id.

    The end-of-text string takes the id after the last one, also where a text itself holds it.  The fast
    library fails on white space of about a million characters, so very long chunks are encoded with the same
    vocabulary's ``.json`` file, which must lie beside the rank file.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    model = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                              special_tokens={END_OF_TEXT: len(ranks)})
    token_bytes = np.zeros(len(ranks), np.int64)
    for token, rank in ranks.items():
        token_bytes[rank] = len(token)

    def encode_apart(text: str) -> list[int]:
        if len(text) <= LONG_CHUNK:
            return model.encode(text, allowed_special="all")
        return _json_model(str(Path(path).with_suffix(".json"))).encode(text, add_special_tokens=False).ids

    def encode(texts: list[str]) -> Encoded:
        """Chunks from a space to a visible character go through the model as one string."""
        plain = np.array([t[0] == " " and not t[-1].isspace() and END_OF_TEXT not in t and len(t) <= LONG_CHUNK
                          for t in texts])
        together = [t for t, p in zip(texts, plain.tolist()) if p]
        ids = np.array(model.encode_ordinary("".join(together)), np.uint32)
        ends = np.cumsum([len(t.encode("utf-8")) for t in together])
        until = np.searchsorted(np.cumsum(token_bytes[ids]), ends, side="right")
        rest, rest_lengths = _joined([encode_apart(t)
                                      for t, p in zip(texts, plain.tolist()) if not p])
        lengths = np.zeros(len(texts), np.int64)
        lengths[plain], lengths[~plain] = np.diff(until, prepend=0), rest_lengths
        out = np.zeros(int(lengths.sum()), np.uint32)
        of_plain = np.repeat(plain, lengths)
        out[of_plain], out[~of_plain] = ids, rest
        return out, lengths

    return ChunkEncoder(encode, adds_space=False)


_encoders: dict[str, ChunkEncoder] = {}


def encoder_for(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file, loaded once.

    ``.model`` files are read by sentencepiece, ``.tiktoken`` files are rank files.
    """
    if path not in _encoders:
        _encoders[path] = (_sentence_pieces if path.endswith(".model") else _byte_ranks)(path)
    return _encoders[path]
