"""Token ids of texts, encoded once for each distinct word where the tokenizer allows it."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache
from struct import pack

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_MOST_WORDS = 2_000_000
_MARKS = b".,;:!?*#%&$|"


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes UTF-8 texts with a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file,
    without begin, end or other added tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self._ids = lambda texts: model.encode(texts, num_threads=1)
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._ids = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        whole, *parts = self._ids(["a b\n\t c's d1!!|", "a", "b", "c's", "d1", "!!|"])
        #: True if white space only parts words and closing marks are encoded apart, so that a
        #: text's ids are those of its words and marks.
        self.by_word = path.endswith(".json") and whole == sum(parts, [])
        self._known: dict[bytes, bytes] = {}

    def _packed_ids(self, texts: list[bytes]) -> list[bytes]:
        return [pack(f"<{len(x)}I", *x) for x in self._ids([t.decode() for t in texts])]

    def _learn(self, words: Iterable[bytes]) -> None:
        """Store the ids of new words. Marks after a letter or digit are looked up apart, which
        leaves far fewer different strings to encode."""
        parts = {}
        for w in words:
            stem = w.rstrip(_MARKS)
            parts[w] = (stem, w[len(stem):]) if stem != w and stem[-1:].isalnum() else (w,)
        new = list({p for pair in parts.values() for p in pair if p not in self._known})
        self._known.update(zip(new, self._packed_ids(new)))
        for w, pair in parts.items():
            self._known[w] = b"".join(map(self._known.__getitem__, pair))

    def packed(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._packed_ids(texts)
        out = []
        for text in texts:
            words = text.split()
            if len(self._known) > _MOST_WORDS:
                self._known = {}
            new = set(words).difference(self._known)
            if new:
                self._learn(new)
            out.append(b"".join(map(self._known.__getitem__, words)))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each Python process."""
    return Encoder(path)
