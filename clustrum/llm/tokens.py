"""Token ids of many texts with a byte-level BPE vocabulary file.

Encoding is the dearest step of packing a corpus, yet most words repeat.  In
this kind of vocabulary a token never reaches across the place before a space
that is followed by something visible, so texts are cut there and the ids of
each piece are looked up; only new pieces are encoded.  The ids are those of
encoding the whole text; the string of a special token gives that token.
"""

from __future__ import annotations

import os
from functools import lru_cache

#: How byte-level vocabularies of this family split text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pieces whose ids a task keeps; all are forgotten when there are more.
KEPT_PIECES = 200_000

ID_BYTES = 4


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character; this undoes it."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(2)
def encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, reusing the ids of repeated pieces."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._special = {text: i.to_bytes(ID_BYTES, "little") for text, i in special.items()}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in tokenizer.get_vocab().items() if token not in special}
        self._encode = tiktoken.Encoding(
            "vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._kept: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return b"".join([i.to_bytes(ID_BYTES, "little") for i in self._encode(text)])

    def forget(self) -> None:
        """Give back the memory of the kept pieces."""
        self._kept.clear()

    def __call__(self, text: str) -> bytes:
        for special, own_id in self._special.items():
            if special in text:
                return own_id.join(self(part) if part else b"" for part in text.split(special))
        first, *pieces = text.split(" ")
        kept = self._kept
        found = list(map(kept.get, pieces))
        if None in found:
            if any(not p or p[0].isspace() for p in pieces):
                first, pieces = _rejoin(first, pieces)
                found = list(map(kept.get, pieces))
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = kept[pieces[i]] = self._ids(" " + pieces[i])
            if len(kept) > KEPT_PIECES:
                kept.clear()
        return self._ids(first) + b"".join(found)


def _rejoin(first: str, pieces: list[str]) -> tuple[str, list[str]]:
    """Undo the cuts before white space and at the end, where a token may cross."""
    joined = [[first]]
    for p in pieces:
        if not p or p[0].isspace():
            joined[-1].append(p)
        else:
            joined.append([p])
    whole = [" ".join(j) for j in joined]
    return whole[0], whole[1:]
