"""Tokenizer files as used inside tasks.

Words repeat within a corpus, so each Python worker remembers the tokens of the
words it has met.  That is exact where a tokenizer never joins characters across
the places at which a text is cut here.  Other tokenizers get whole texts.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

from baobab.llm.common import BoundedCache

# Words remembered per Python worker: about 100 MB.
CACHED_WORDS = 400_000
# Long texts are cut into blocks of about this many characters, so that memory doesn't grow with a text.
BLOCK_CHARS = 1 << 20

_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
# A word with the one space before it, or a run of white space: byte-level tokenizers join nothing beyond these.
_SPACED_WORD = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Python's \s holds these separators, the tokenizers' does not.
_OTHER_SPACE = re.compile("[\x1c-\x1f]")


def file_digest(path: str) -> str:
    """Version of a tokenizer: the SHA-256 of its file."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a long text before single spaces that stand between two words."""
    start = 0
    while len(text) - start > size:
        cut = _INNER_SPACE.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=4)
def token_counter(path: str) -> Callable[[str], int]:
    """Function that counts a text's tokens, without added begin or end tokens.

    ``.json`` files are read by the library tokenizers and ``.model`` files by
    sentencepiece; special strings inside a text are handled as these do by default.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text, num_threads=1))
    tokenizer = _load(path)
    whole = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    settings = json.loads(tokenizer.to_str())
    splitter = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
        return whole
    words = BoundedCache(whole, CACHED_WORDS)
    added = [t["content"] for t in settings["added_tokens"]]

    def count(text: str) -> int:
        if _OTHER_SPACE.search(text) or any(t in text for t in added):
            return whole(text)
        return sum(sum(map(words.__getitem__, _SPACED_WORD.findall(b))) for b in blocks(text))

    return count


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.lru_cache(maxsize=4)
def id_encoder(path: str) -> Callable[[str], bytes]:
    """Function that gives a text's token ids as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space, so that every word can be encoded alone.
    Where a tokenizer also lower-cases and keeps letters apart from punctuation,
    its model gets plain words directly, which takes a third of the time.
    """
    tokenizer = _load(path)
    settings = tokenizer.to_str()
    direct = all(x in settings for x in ('"Lowercase"', '"NFC"', "|[\\\\p{L}]+|", '"ByteLevel"')) and '"dropout":null' in settings.replace(" ", "")
    model, letters = tokenizer.model, _byte_letters()

    def encode(word: str) -> bytes:
        if direct:
            plain = word.rstrip(".,;:!?")
            if plain.isalpha() and "\u03a3" not in plain:  # the lower case of sigma depends on what follows it
                if plain != word:
                    return words[plain] + words[word[len(plain) :]]
                if plain != (lower := plain.lower()):
                    return words[lower]
                if unicodedata.is_normalized("NFC", plain):
                    ids = [t.id for t in model.tokenize(plain.encode().decode("latin-1").translate(letters))]
                    return struct.pack(f"<{len(ids)}I", *ids)
        ids = tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    words = BoundedCache(encode, CACHED_WORDS)
    words[""] = b""

    def ids(text: str) -> bytes:
        plain = (b.replace("\n", " ").replace("\t", " ").replace("\r", " ") for b in blocks(text))
        return b"".join(b"".join(map(words.__getitem__, b.split(" "))) for b in plain)

    return ids
