"""Token ids of single words, for tokenizers whose tokens end at white space.

The tokenizers library spends most of its time per word around the merges, not in them.
Words of Latin letters, digits and signs are therefore sent through tiktoken's merge
loop, a few thousand at a time; it gives the same ids, as the vocabulary numbers its
tokens in the order of the merges.  All other words, and all words of other kinds of
tokenizers, go through the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

#: How the vocabularies that may take the short way split a text into pieces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters whose lower case and normal form don't depend on their neighbours.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: The same split for lower-case text of those characters.
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\2]+")
PIECE_END, WORD_END = "\1", "\2"
BATCH = 5000
#: Texts of so many bytes are looked up together.
CHUNK = 16 << 20
#: Words that a task remembers; new ones take most of the time.
MOST_WORDS = 1_000_000


def _in_merge_order(settings: dict) -> bool:
    """Whether the vocabulary splits as above and numbers its tokens in the order of the merges."""
    model, first = settings["model"], settings.get("pre_tokenizer") or {}
    split = (first.get("pretokenizers") or [{}])[0].get("pattern", {}).get("Regex")
    lower = {"type": "Lowercase"} in (settings.get("normalizer") or {}).get("normalizers", [])
    if not lower or split != SPLIT or model.get("end_of_word_suffix") != "</w>":
        return False
    ids = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
    return ids == sorted(ids) and len(set(ids)) == len(ids)


def _merge_loop(vocab: dict[str, int]) -> tiktoken.Encoding:
    """The vocabulary by the bytes of its tokens; a token that ends a piece ends with ``PIECE_END``."""
    letters = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 64)]))
    shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letters)[0][0]
    byte = dict(zip(shown, letters.encode(), strict=True))
    ranks = {}
    for token, number in vocab.items():
        ends = token.endswith("</w>")
        known = [byte.get(c) for c in (token[:-4] if ends else token)]
        if None not in known and 1 not in known and 2 not in known:
            ranks[bytes(known) + b"\1" * ends] = number
    ranks[WORD_END.encode()] = max(vocab.values()) + 1
    return tiktoken.Encoding("words", pat_str="[^\1\2]+\1|\2", mergeable_ranks=ranks, special_tokens={})


def word_encoder(tokenizer: str) -> Callable[[list[str]], Iterator[bytes]]:
    """A function that gives each word's ids as unsigned 32-bit integers, lowest byte first.

    ``tokenizer`` is the content of a tokenizer file.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library, settings = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
    library.encode_special_tokens = True
    merges = _merge_loop(settings["model"]["vocab"]) if _in_merge_order(settings) else None

    def by_library(words: list[str]) -> list[bytes]:
        return [np.array(f.ids, "<u4").tobytes() for f in library.encode_batch_fast(words, add_special_tokens=False)]

    def by_merge_loop(words: list[str]) -> list[bytes]:
        text = WORD_END.join(words).lower() + WORD_END
        ids = np.array(merges.encode_ordinary(PIECE.sub(r"\g<0>" + PIECE_END, text)), "<u4")
        ends = np.flatnonzero(ids == merges.max_token_value)
        codes, starts = ids.tobytes(), [0, *(4 * ends + 4).tolist()]
        return [codes[a : b] for a, b in zip(starts, (4 * ends).tolist(), strict=False)]

    def encode(words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), BATCH):
            texts = words[i : i + BATCH]
            plain = [merges is not None and PLAIN.fullmatch(t) is not None for t in texts]
            short = iter(by_merge_loop([t for t, p in zip(texts, plain, strict=True) if p]) if any(plain) else ())
            other = iter(by_library([t for t, p in zip(texts, plain, strict=True) if not p]))
            yield from (next(short if p else other) for p in plain)

    return encode


class TextEncoder:
    """Encodes whole texts, remembering the ids of about ``most`` words.

    A chunk's words are told apart first, so that each is looked up once however often
    it occurs.  When there are more than ``most``, those of the latest chunk stay.
    Remembered words lie end to end in Arrow arrays: as Python objects they would take
    several times the memory, in every Python worker and for as long as it lives.
    """

    def __init__(self, tokenizer: str, most: int = MOST_WORDS):
        self.new, self.most = word_encoder(tokenizer), most
        self.words, self.codes = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encoded(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text (null: none), as unsigned 32-bit integers, lowest byte first."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        ends, start = np.cumsum(pc.binary_length(texts).to_numpy()), 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + CHUNK, "right")), start + 1)
            yield from self._chunk(texts[start:end])
            start = end

    def _codes(self, distinct: pa.Array) -> pa.Array:
        """The ids of each of these words, which are remembered from now on."""
        places = pc.index_in(self.words, distinct)
        if len(self.words) > self.most:
            self.words, self.codes = self.words.filter(places.is_valid()), self.codes.filter(places.is_valid())
            places = places.drop_null()
        known, places = self.codes.filter(places.is_valid()), places.drop_null().to_numpy()
        missing = np.ones(len(distinct), bool)
        missing[places] = False
        new = distinct.filter(pa.array(missing))
        batches = (new[i : i + BATCH].to_pylist() for i in range(0, len(new), BATCH))
        made = pa.concat_arrays([self.codes[:0], *(pa.array(list(self.new(b)), pa.large_binary()) for b in batches)])
        self.words, self.codes = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.codes, made])
        order = np.empty(len(distinct), np.int64)
        order[places], order[missing] = np.arange(len(known)), np.arange(len(known), len(distinct))
        return pa.concat_arrays([known, made]).take(pa.array(order))

    def _chunk(self, texts: pa.Array) -> Iterator[bytes]:
        split = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        words, counts = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy()
        del split
        codes = self._codes(words.dictionary).take(words.indices)
        del words
        pa.default_memory_pool().release_unused()
        if not len(codes):
            yield from [b""] * len(texts)
            return
        places = np.frombuffer(codes.buffers()[1], np.int64)[: len(codes) + 1]
        ends = places[np.cumsum(counts)].tolist()
        data = codes.buffers()[2]
        for a, b in zip([0, *ends], ends, strict=False):
            yield data[a:b].to_pybytes()
