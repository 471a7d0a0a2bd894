"""Token ids of whole texts, word by word.

Tokenizers whose pieces never cross white space give a text the ids of its
words in a row.  A worker therefore encodes each word once and keeps its ids,
which is several times faster than encoding every text in full.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from struct import pack

from pyspark import SparkFiles

#: Words whose ids a worker keeps; beyond it the older half is forgotten.
KEPT_WORDS = 600_000

_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_ENDS = ".,!?;:*|"
_PRINTED = [b for b in range(33, 256) if b < 127 or b > 160 and b != 173]
_UNPRINTED = sorted(set(range(256)).difference(_PRINTED))
#: Byte-level vocabularies write a byte as its own character, or one from 256 on if it has none.
_CHARACTERS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(_UNPRINTED)}
_BYTES = str.maketrans({c: "".join(_CHARACTERS[b] for b in c.encode())
                        for c in map(chr, range(0xDF, 0x100))})
#: Texts whose words are looked up at once.
TOGETHER = 512


def _split(text: str | None) -> list[str]:
    """The parts between white space; characters 28 to 31 separate for Python only."""
    if not text:
        return []
    return re.split(r"[^\S\x1c-\x1f]+", text) if _SEPARATORS.search(text) else text.split()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to the tokenizer's own."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.full = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        steps = json.dumps([spec.get("normalizer"), spec.get("pre_tokenizer")])
        self.by_word = (bool(spec["model"].get("end_of_word_suffix"))
                        and '"content": " "' in steps and '"Lowercase"' in steps
                        and spec.get("post_processor") is None)
        # The same model for lower-case words of Latin letters, which need no normalising.
        self.letters = Tokenizer.from_str(json.dumps(spec | {
            "normalizer": None, "added_tokens": [],
            "pre_tokenizer": {"type": "WhitespaceSplit"}})) if self.by_word else None
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    @staticmethod
    def _pack(encodings) -> list[bytes]:
        return [pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in encodings)]

    def _learn(self, words: list[str]) -> None:
        """Put the ids of ``words`` in ``self.new``."""
        parts, plain, other = [], {}, []
        for w in words:
            core = w.rstrip(_ENDS)
            if _PLAIN.fullmatch(core):
                core, end = core.lower(), w[len(core):]
                parts.append((w, core, end))
                plain[core] = None
                if end:
                    plain[end] = None
            else:
                other.append(w)
        known = {w: self.new.get(w) or self.old.get(w) for w in plain}
        ask = [w for w, ids in known.items() if ids is None]
        known |= zip(ask, self._pack(self.letters.encode_batch_fast(
            [w.translate(_BYTES) for w in ask], add_special_tokens=False)), strict=True)
        self.new |= known
        for w, core, end in parts:
            self.new[w] = known[core] + known[end] if end else known[core]
        self.new |= zip(other, self._pack(self.full.encode_batch_fast(
            other, add_special_tokens=False)), strict=True)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is an empty one."""
        if not self.by_word:
            return self._pack(self.full.encode_batch_fast(
                [t or "" for t in texts], add_special_tokens=False))
        out: list[bytes] = []
        for at in range(0, len(texts), TOGETHER):
            words = [_split(t) for t in texts[at:at + TOGETHER]]
            if len(self.new) > KEPT_WORDS:
                self.old, self.new = self.new, {}
            missing = set().union(*words).difference(self.new)
            unknown = []
            for w in missing:
                ids = self.old.get(w)
                if ids is None:
                    unknown.append(w)
                else:
                    self.new[w] = ids
            self._learn(unknown)
            out += [b"".join(map(self.new.__getitem__, w)) for w in words]
        return out


@lru_cache(maxsize=2)
def encoder(file_name: str) -> TextEncoder:
    """A worker's encoder for a tokenizer file that the job sent along."""
    import os
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return TextEncoder(f.read())


def forget() -> None:
    """Free the encoders that this worker keeps, with their words.

    Spark uses a worker again for later jobs.  Those that don't encode texts call
    this, as the kept words can take hundreds of MB.
    """
    encoder.cache_clear()


def ship(spark, tokenizer_path: str) -> str:
    """Send the tokenizer file to every executor; returns the name to open it by."""
    spark.sparkContext.addFile(tokenizer_path)
    return tokenizer_path.rpartition("/")[2]
