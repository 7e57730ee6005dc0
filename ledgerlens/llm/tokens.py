"""Token ids of whole texts, encoded word by word with a memory of words already seen.

The vocabulary ignores letter case and never joins characters across white space or across
the border between a letter and a following full stop or comma. The ids of a text are thus
those of such parts in a row, and a part is encoded only when a worker first meets it.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice

VOCABULARY = "word_bpe_49k.json"
#: Parts a worker remembers before it forgets the later half.
REMEMBERED = 1_000_000
_STOP = re.compile(rb"[.,](?<=[a-z][.,])[.,]*(?=\s|\Z)")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Little-endian unsigned 32-bit ids of texts."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        # Spark already runs a task on every core, so the tokenizer needs no threads of its own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" in text:  # may be a special token, which is spelled in one way only
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        parts = _STOP.sub(rb" \g<0>", text.encode().lower()).split()
        known = self.known
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            missing = list(set(parts).difference(known))
        if len(known) + len(missing) > self.remembered:
            # parts met early are the frequent ones
            known = self.known = dict(islice(known.items(), self.remembered // 2))
            missing = list(set(parts).difference(known))
        found = self.tokenizer.encode_batch_fast([p.decode() for p in missing], add_special_tokens=False)
        known.update(zip(missing, [array("I", f.ids).tobytes() for f in found]))
        return b"".join([known[p] for p in parts])


@lru_cache(maxsize=2)
def word_encoder(path: str, remembered: int = REMEMBERED) -> WordEncoder:
    """The worker's encoder for a vocabulary; its memory lasts from task to task."""
    return WordEncoder(path, remembered)
