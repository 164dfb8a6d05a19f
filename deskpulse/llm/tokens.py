"""Token ids of whole texts, encoding each distinct word of a batch only once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words remembered by one worker process. When there are more, those that came only once are forgotten.
REMEMBERED_WORDS = 600_000
# New words that are encoded as one text where their ids can be told apart again.
JOINED_WORDS = 500
# Texts given to the tokenizer at once; its own notes on them take far more memory than the ids.
ENCODED_TEXTS = 16


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, which every worker must be able to read."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes batches of texts exactly as the tokenizer would encode each text.

    A text is cut before single spaces. No token of these tokenizers crosses
    such a cut unless white space stands before the space too; texts with such
    runs are encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        # Bytes of each id, for tokenizers whose ids spell a text byte by byte.
        self.id_bytes = None
        if self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel):
            vocabulary = self.tokenizer.get_vocab()
            self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.id_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        # A token that always splits a text where it stands, so that words can be told apart by it.
        added = self.tokenizer.get_added_tokens_decoder()
        self.added_starts = {t.content[0] for t in added.values()}
        marks = ((i, t.content) for i, t in added.items() if not (t.normalized or t.lstrip or t.rstrip or t.single_word))
        self.mark, self.mark_text = next(marks, (None, ""))
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}  # numbers in the order of the words
        self.ids, self.starts, self.sizes = array("I"), array("q"), array("q")
        self.again = np.zeros(0, bool)  # whether a word came again after it was remembered

    def _forget(self) -> None:
        """Make room, but keep words that came again, at most half of all."""
        keep = np.flatnonzero(self.again)[: REMEMBERED_WORDS // 2]
        ids, sizes = self._gather(keep)
        words = list(self.known)
        self._clear()
        self._remember([words[i] for i in keep.tolist()], ids, sizes)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        parts = (texts[i : i + ENCODED_TEXTS] for i in range(0, len(texts), ENCODED_TEXTS))
        return [e.ids for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words))))
        self.starts.frombytes((len(self.ids) + np.cumsum(sizes) - sizes).tobytes())
        self.sizes.frombytes(sizes.tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())
        self.again = np.append(self.again, np.zeros(len(words), bool))

    def _remember_joined(self, words: list[str]) -> None:
        """Encode many words as one text; each starts with a space and ends without white space."""
        ids = self._encode(["".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)])
        ids = np.fromiter(chain.from_iterable(ids), np.int64)
        ends = np.cumsum(self.id_bytes[ids])
        word_ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy(), dtype=np.int64)
        self._remember(words, ids, np.diff(np.searchsorted(ends, word_ends) + 1, prepend=0))

    def _remember_marked(self, words: list[str]) -> None:
        """Encode many words as one text with the mark after each; none may hold a part of an added token."""
        parts = (words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS))
        ids = np.fromiter(chain.from_iterable(self._encode([self.mark_text.join([*part, ""]) for part in parts])), np.int64)
        ends = np.flatnonzero(ids == self.mark)
        self._remember(words, np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Index of each word in the memory, after encoding the new ones."""
        if len(self.known) + len(words) > max(REMEMBERED_WORDS, len(words)):
            self._forget()
        before = len(self.known)
        new = [w for w in words if w not in self.known]
        if self.id_bytes is not None:
            self._remember_joined([w for w in new if w[:1] == " " and not w[-1].isspace()])
            new = [w for w in new if w[:1] != " " or w[-1].isspace()]
        if self.mark is not None:
            self._remember_marked([w for w in new if self.added_starts.isdisjoint(w)])
            new = [w for w in new if not self.added_starts.isdisjoint(w)]
        coded = self._encode(new)
        self._remember(new, np.fromiter(chain.from_iterable(coded), np.int64), np.fromiter(map(len, coded), np.int64, len(coded)))
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.again[numbers[numbers < before]] = True
        return numbers

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the numbered words in a row, and how many each has."""
        sizes = np.frombuffer(self.sizes, np.int64)[numbers] if len(numbers) else np.empty(0, np.int64)
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return np.empty(0, np.uint32), sizes
        shift = np.frombuffer(self.starts, np.int64)[numbers] - (ends - sizes)
        return np.frombuffer(self.ids, np.uint32)[np.repeat(shift, sizes) + np.arange(ends[-1])], sizes

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the offsets of each text; null counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        whole = pc.match_substring_regex(texts, r"[\s\pZ\x{85}\x0b\x1c-\x1f] ").to_numpy(zero_copy_only=False)
        pieces = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        counts = np.asarray(pieces.value_lengths(), dtype=np.int64)
        flat = pieces.flatten()
        inner = np.ones(len(flat), np.int8)
        inner[np.cumsum(counts) - counts] = 0  # the first piece of a text has no space before it
        coded = pc.binary_join_element_wise(pa.array(["", " "]).take(pa.array(inner)), flat, "").dictionary_encode()
        words = self._numbers(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = self._gather(words[coded.indices.to_numpy()] if len(words) else words)
        lengths = np.zeros(len(texts), np.int64)
        running = np.concatenate([[0], np.cumsum(sizes)])
        lengths[~whole] = np.diff(running[np.concatenate([[0], np.cumsum(counts)])])
        if whole.any():
            others = self._encode(texts.filter(pa.array(whole)).to_pylist())
            lengths[whole] = [len(x) for x in others]
            out = np.empty(lengths.sum(), np.uint32)
            here = np.repeat(whole, lengths)
            out[~here] = ids
            out[here] = np.fromiter((i for x in others for i in x), np.uint32, int(here.sum()))
            ids = out
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id).astype(np.uint32)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's own encoder for a tokenizer file."""
    return Encoder(path)
