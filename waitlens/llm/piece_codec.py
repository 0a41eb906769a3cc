"""Byte-pair encoding with a SentencePiece model file, merged for many words at once.

The distinct words of a batch lie side by side in flat arrays of symbols.  Each
round finds every word's best pair and merges its occurrences from the left, then
closes the gaps; words without a pair leave.  An occurrence waits for the next
round if an earlier merge in its word opens a pair that comes first, so the order
of merges is that of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from waitlens.llm.common import gather_ranges, map_batches, sums_between, text_slices

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)


class PieceEncoder:
    """Encodes and decodes with a BPE model that has byte fallback and no rewriting of text but for spaces."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(self.model.vocab_size())
                 if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        pieces = {self.model.id_to_piece(i): i for i in plain}
        chars = sorted({c for piece in pieces for c in piece})
        #: A symbol is a piece or a character of one.
        self.symbols = {text: i for i, text in enumerate(dict.fromkeys([*chars, *pieces]))}
        self.points = np.array([ord(c) for c in chars], np.uint32)
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = np.array([pieces.get(text, -1) for text in self.symbols], np.int64)
        scores = np.array([self.model.get_score(i) for i in pieces.values()])
        ranks = np.unique(-scores, return_inverse=True)[1]
        pairs = sorted((self.symbols[piece[:k]] * len(self.symbols) + self.symbols[piece[k:]], rank, self.symbols[piece])
                       for piece, rank in zip(pieces, ranks.tolist(), strict=True) for k in range(1, len(piece))
                       if piece[:k] in self.symbols and piece[k:] in self.symbols)
        keys, ranks, merged = zip(*pairs, strict=True)
        self.keys = np.array([*keys, 2**62], np.int64)
        self.ranks = np.array([*ranks, NO_PAIR], np.int32)
        self.merged = np.array([*merged, 0], np.int64)
        #: Signs that no piece has after a letter: words can be cut there as well as before spaces.
        self.closing = "".join(c for c in ".,\n" if not any(re.search(f"[A-Za-z]{re.escape(c)}", p) for p in pieces))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the model has pieces that go on after a word's end")

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NO_PAIR where the two do not merge."""
        size = len(self.symbols)
        known = (left < size) & (right < size) & (left >= 0) & (right >= 0)
        keys = np.where(known, left * size + right, -1)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR), self.merged[at]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and the number of ids of each word."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        at = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        # Characters that no piece has get numbers beyond all symbols.
        symbol = np.where(self.points[at] == points, at, len(self.symbols) + points.astype(np.int64))
        done_words, done_symbols = [], []
        right = np.append(symbol[1:], -1)
        rank = np.where(word == np.append(word[1:], -1), self.look_up(symbol, right)[0], NO_PAIR)
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NO_PAIR
            if over.any():
                done_words.append(word[over])
                done_symbols.append(symbol[over])
                word, symbol, rank, best = (x[~over] for x in (word, symbol, rank, best))
                if not len(symbol):
                    break
            chosen = np.flatnonzero(rank == best)
            # Of overlapping occurrences, as in "aaaa", take every second from the left.
            run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            chosen = chosen[(np.arange(len(chosen)) - np.repeat(run, np.diff(run, append=len(chosen)))) % 2 == 0]
            new = self.look_up(symbol[chosen], symbol[chosen + 1])[1]
            own = word[chosen]
            before, after = np.maximum(chosen - 1, 0), np.minimum(chosen + 2, len(word) - 1)
            left = np.where((chosen > 0) & (word[before] == own), symbol[before], -1)
            joined = np.diff(chosen, prepend=-9) == 2
            left[joined & (left >= 0)] = new[np.flatnonzero(joined & (left >= 0)) - 1]
            right = np.where((chosen + 2 < len(word)) & (word[after] == own), symbol[after], -1)
            sooner = np.minimum(self.look_up(left, new)[0], self.look_up(new, right)[0]) <= best[chosen]
            earlier = np.cumsum(sooner) - sooner
            first = np.flatnonzero(np.diff(own, prepend=-1))
            take = earlier == np.repeat(earlier[first], np.diff(first, append=len(own)))
            chosen, new = chosen[take], new[take]
            symbol[chosen] = new
            keep = np.ones(len(symbol), bool)
            keep[chosen + 1] = False
            moved = np.cumsum(keep) - 1
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.unique(np.concatenate((moved[chosen], np.maximum(moved[chosen] - 1, 0))))
            follows = np.minimum(changed + 1, len(word) - 1)
            pair = (changed + 1 < len(word)) & (word[follows] == word[changed])
            rank[changed] = np.where(pair, self.look_up(symbol[changed], symbol[follows])[0], NO_PAIR)
        if not done_words:
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        word, symbol = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return self.to_ids(word[order], symbol[order], len(words))

    def to_ids(self, word: np.ndarray, symbol: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols as ids, with characters that are no piece spelled in bytes."""
        size = len(self.symbols)
        ids = np.where(symbol < size, self.ids[np.minimum(symbol, size - 1)], -1)
        sizes = np.ones(len(ids), np.int64)
        if (spelled := np.flatnonzero(ids < 0)).size:
            points = np.where(symbol[spelled] < size, self.points[np.minimum(symbol[spelled], len(self.points) - 1)],
                              symbol[spelled] - size)
            found, which = np.unique(points, return_inverse=True)
            spellings = [[self.byte_ids[b] for b in chr(p).encode()] for p in found.tolist()]
            sizes[spelled] = np.array([len(s) for s in spellings])[which]
            ids = np.repeat(ids, sizes)
            starts = (np.cumsum(sizes) - sizes)[spelled]
            ids[gather_ranges(starts, sizes[spelled])] = np.concatenate([spellings[w] for w in which.tolist()])
        return ids, np.bincount(word, weights=sizes, minlength=n_words).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """Ids of all distinct words, the number of each word's ids, each text's words, and where they start."""
        texts = pc.fill_null(texts, "")
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
        cut = pc.replace_substring(pc.replace_substring(texts, " ", SPACE), SPACE, mark + SPACE)
        cut = pc.replace_substring(cut, SPACE + mark, SPACE)
        cut = pc.if_else(pc.starts_with(cut, mark), pc.binary_join_element_wise(SPACE, pc.utf8_slice_codeunits(cut, 1), ""),
                         pc.if_else(pc.equal(cut, ""), "", pc.binary_join_element_wise(SPACE, cut, "")))
        if self.closing:
            cut = pc.replace_substring_regex(cut, f"([A-Za-z])([{re.escape(self.closing)}])", rf"\1{mark}\2")
        lists = pc.split_pattern(cut, mark)
        words = lists.flatten().dictionary_encode()
        ids, sizes = self.merge_words(words.dictionary.to_pylist())
        return ids, sizes, words, lists.offsets.to_numpy() - lists.offsets[0].as_py()


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once in each Python worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, doc_id: Column, text: Column, model: str) -> DataFrame:
    """One row per document: doc_id, its ids as decimal numbers joined by commas, their number, and the decoded text.

    A null text counts as empty: no ids, and an empty decoded text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=6 << 20):
            own = encoder(model)
            ids, sizes, words, offsets = own.encode(batch.column("text"))
            codes = words.indices.to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            numbers = ids.tolist()
            written = np.array([",".join(map(str, numbers[s:s + n])) for s, n in zip(starts.tolist(), sizes.tolist(), strict=True)],
                               object)
            for first in range(0, batch.num_rows, 500):
                bounds = offsets[first:first + 501]
                used = codes[bounds[0]:bounds[-1]]
                flat = ids[gather_ranges(starts[used], sizes[used])].tolist()
                n_ids = sums_between(sizes[used], bounds - bounds[0])
                ends = np.cumsum(n_ids)
                lists = [flat[e - n:e] for e, n in zip(ends.tolist(), n_ids.tolist(), strict=True)]
                shown = written[used]
                joined = [",".join(filter(None, shown[a:b])) for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(lists)), pa.array(n_ids),
                     pa.array(joined, pa.string()), pa.array(own.model.decode(lists), pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return map_batches(
        docs.select(doc_id.cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")), run, "doc_id long, n_tokens long, ids string, decoded string")
