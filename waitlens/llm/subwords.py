"""Token ids of whole texts from a tokenizer file, encoding each distinct piece of a batch once.

Texts are cut only where the tokenizer's own pre-tokenization always cuts, so
joining the ids of the pieces gives exactly the ids of the text.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waitlens.llm.common import gather_ranges, sums_between

#: White space in Unicode, as a character class body.
SPACES = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in set(shown))
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class SubwordEncoder:
    """Encodes Arrow text columns with a byte-level tokenizer file.

    ``drops_space`` is for vocabularies that ignore white space and case; the
    others treat a space as the first letter of the word after it.  Strings of
    special tokens in a text get the ids of those tokens, as the library gives them.
    """

    def __init__(self, path: str, drops_space: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.drops_space = drops_space
        self.letters = byte_letters()
        small = "a-zß-öø-ÿ"
        self.word = f"^[{small}]+$" if drops_space else f"^ ?[A-ZÀ-ÖØ-Þ{small}]+$"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
        if self.drops_space:
            cut = pc.replace_substring(pc.replace_substring(pc.ascii_lower(texts), "\n", mark), " ", mark)
        else:
            cut = pc.replace_substring(pc.replace_substring(texts, "\n", f"{mark}\n{mark}"), " ", f"{mark} ")
        cut = pc.replace_substring_regex(cut, "([A-Za-z])([.,])", rf"\1{mark}\2")
        if not self.drops_space:  # a run of white space is cut by rules of its own: leave such texts whole
            cut = pc.if_else(pc.match_substring_regex(texts, f"[{SPACES}][{SPACES}]"), texts, cut)
        for token in self.special:  # in any case, as lower case could make one of what is none
            cut = pc.if_else(pc.match_substring(texts, token, ignore_case=True), texts, cut)
        lists = pc.split_pattern(cut, mark)
        pieces = lists.flatten().dictionary_encode()
        ids, lengths = self.encode_pieces(pieces.dictionary)
        codes = pieces.indices.to_numpy(zero_copy_only=False)
        sizes = lengths[codes]
        starts = np.cumsum(lengths) - lengths
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return ids[gather_ranges(starts[codes], sizes)], sums_between(sizes, offsets)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces: single words go straight to the model, the rest through the whole tokenizer."""
        single = pc.match_substring_regex(pieces, self.word).to_numpy(zero_copy_only=False)
        ascii_only = pc.string_is_ascii(pieces).to_numpy(zero_copy_only=False)
        model, letters, space = self.tokenizer.model, self.letters, self.letters[0x20]
        found: list[list[int]] = []
        rest: list[int] = []
        for i, (piece, word, plain) in enumerate(zip(pieces.to_pylist(), single, ascii_only, strict=True)):
            if word:
                shown = piece.replace(" ", space) if plain else "".join(map(letters.get, piece.encode()))
                found.append([t.id for t in model.tokenize(shown)])
            else:
                found.append([])
                rest.append(i)
        texts = pieces.take(pa.array(rest, pa.int64())).to_pylist()
        for i, done in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            found[i] = done.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths
