"""Token ids of whole texts."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words that normalising and splitting leave as they are.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


class Encoder:
    """Encodes texts with a tokenizer file, encoding each distinct word once.

    Vocabularies that drop white space encode a text as the ids of its words in
    a row, so words seen before are looked up. Other vocabularies encode each
    text as a whole. ``most_words`` bounds the memory of the look-up table.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.folds_case = self._ids(["Az"]) == self._ids(["aZ"]) == self._ids(["az"])
        self.by_word = self._ids([" a  b\n\na "]) == [b"".join(self._ids(["a", "b", "a"]))]
        self.plain = self._plain_tokenizer(path) if self.by_word else None

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _plain_tokenizer(self, path: str) -> Tokenizer | None:
        """The tokenizer without its normalising and splitting, if it encodes plain words alike and marks where they end."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        plain = Tokenizer.from_file(path)
        plain.normalizer, plain.pre_tokenizer = None, ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = plain.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        probe = ["a", "river", "über", "façade", "straße"]
        same = plain.encode(probe, is_pretokenized=True, add_special_tokens=False).ids == self.tokenizer.encode(
            " ".join(probe), add_special_tokens=False).ids
        return plain if same else None

    def __call__(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return b""
        if not self.by_word:
            return self._ids([text])[0]
        if self.folds_case and text.isascii():
            lowered = text.lower()
            # Special tokens are found before case is folded, so a text must not gain one.
            text = text if any(s in lowered for s in self.special) else lowered
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self.known.get, words))
        new = [i for i, x in enumerate(ids) if x is None]
        if new:
            if len(self.known) > self.most_words:
                self.known.clear()
            self._learn({words[i] for i in new})
            for i in new:
                ids[i] = self.known[words[i]]
        return b"".join(ids)

    def _learn(self, words: set[str]) -> None:
        # A letter and a final comma or full stop are always separate tokens, so "word," needs only "word" and ",".
        stems = {w: w[:-1] for w in words if w[-1:] in (",", ".") and w[-2:-1].isascii() and w[-2:-1].isalpha()}
        fresh = {stems.get(w, w) for w in words}.difference(self.known) | {",", "."}
        plain = list(filter(PLAIN_WORD.fullmatch, fresh)) if self.plain else []
        if plain:
            self._learn_plain(plain)
        self._learn_joined(list(fresh.difference(plain)))
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[-1]]

    def _learn_plain(self, words: list[str]) -> None:
        """Encode plain words together; a word's last token says that it ends."""
        encoded = self.plain.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(encoded.ids, dtype="<u4")
        cuts, ids = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
        self.known.update(zip(words, (ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False)), strict=True))

    def _learn_joined(self, words: list[str]) -> None:
        """Encode the words as one text, which is faster, and tell their ids apart by where they start in it."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4").tobytes()
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        cuts = (4 * np.searchsorted([start for start, _ in encoded.offsets], starts)).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:], strict=False))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder for ``path``, kept for as long as the Python worker lives."""
    return Encoder(path)
